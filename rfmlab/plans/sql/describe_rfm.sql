-- Descriptive statistics of the customers' raw recency, frequency and monetary values.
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
SELECT 'recency' AS feature, CAST(count(recency) AS BIGINT) AS count, round_even(avg(CAST(recency AS DOUBLE)) * 100, 0) / 100 AS mean, round_even(stddev_samp(CAST(recency AS DOUBLE)) * 100, 0) / 100 AS stddev, round_even(min(CAST(recency AS DOUBLE)) * 100, 0) / 100 AS min, round_even(quantile_cont(CAST(recency AS DOUBLE), 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(CAST(recency AS DOUBLE), 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(CAST(recency AS DOUBLE), 0.75) * 100, 0) / 100 AS p75, round_even(max(CAST(recency AS DOUBLE)) * 100, 0) / 100 AS max FROM rfm
UNION ALL SELECT 'frequency', CAST(count(frequency) AS BIGINT), round_even(avg(CAST(frequency AS DOUBLE)) * 100, 0) / 100 AS mean, round_even(stddev_samp(CAST(frequency AS DOUBLE)) * 100, 0) / 100 AS stddev, round_even(min(CAST(frequency AS DOUBLE)) * 100, 0) / 100 AS min, round_even(quantile_cont(CAST(frequency AS DOUBLE), 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(CAST(frequency AS DOUBLE), 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(CAST(frequency AS DOUBLE), 0.75) * 100, 0) / 100 AS p75, round_even(max(CAST(frequency AS DOUBLE)) * 100, 0) / 100 AS max FROM rfm
UNION ALL SELECT 'monetary', CAST(count(monetary) AS BIGINT), round_even(avg(CAST(monetary AS DOUBLE)) * 100, 0) / 100 AS mean, round_even(stddev_samp(CAST(monetary AS DOUBLE)) * 100, 0) / 100 AS stddev, round_even(min(CAST(monetary AS DOUBLE)) * 100, 0) / 100 AS min, round_even(quantile_cont(CAST(monetary AS DOUBLE), 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(CAST(monetary AS DOUBLE), 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(CAST(monetary AS DOUBLE), 0.75) * 100, 0) / 100 AS p75, round_even(max(CAST(monetary AS DOUBLE)) * 100, 0) / 100 AS max FROM rfm
