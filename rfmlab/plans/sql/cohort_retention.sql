-- Buyers and revenue of each first-purchase month in later months.
WITH clean AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0, false)
),
dated AS (SELECT *, date_trunc('month', invoice_date) AS month, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS first FROM clean),
sizes AS (SELECT first, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INT) AS months_since,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       100 * count(DISTINCT customer_id) / any_value(cohort_size) AS retention_pct, CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue
FROM dated JOIN sizes USING (first) GROUP BY first, month
