-- RFM of each customer over the clean lines up to the end of every month with sales.
WITH clean AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0, false)
),
months AS (SELECT date_trunc('month', invoice_date) AS m, max(invoice_date) AS latest FROM clean GROUP BY m),
ends AS (SELECT m, max(latest) OVER (ORDER BY m) + INTERVAL 1 DAY AS snapshot FROM months)
SELECT strftime(m, '%Y-%m') AS month, customer_id,
       CAST(floor((epoch_us(any_value(snapshot)) - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(total_price) AS DOUBLE) AS monetary
FROM ends JOIN clean ON invoice_date < m + INTERVAL 1 MONTH GROUP BY m, customer_id
