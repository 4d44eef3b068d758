-- Recency (whole days), frequency (distinct invoices) and monetary value per customer.
WITH clean AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0, false)
),
per_customer AS (
  SELECT customer_id, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice_no) AS frequency, sum(total_price) AS spend
  FROM clean GROUP BY customer_id
),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM per_customer),
rfm AS (
  SELECT customer_id,
         CAST(floor((epoch_us(snapshot) - epoch_us(last_purchase)) / 86400000000.0) AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency,
         CAST(spend AS DOUBLE) AS monetary
  FROM per_customer, snap
)
SELECT customer_id, recency, frequency, monetary FROM rfm
