-- Nearest published K-Means centroid of every customer.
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
),
logged AS (
  SELECT customer_id, CAST(recency AS DOUBLE) AS recency, ln(1 + frequency) AS frequency, ln(1 + monetary) AS monetary
  FROM rfm
),
q AS (
  SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
         quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
         quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
  FROM logged
),
params AS (
  SELECT r[2] AS r_med, CASE WHEN r[3] - r[1] = 0 THEN 1.0 ELSE r[3] - r[1] END AS r_iqr,
         f[2] AS f_med, CASE WHEN f[3] - f[1] = 0 THEN 1.0 ELSE f[3] - f[1] END AS f_iqr,
         m[2] AS m_med, CASE WHEN m[3] - m[1] = 0 THEN 1.0 ELSE m[3] - m[1] END AS m_iqr
  FROM q
),
scaled AS (
  SELECT customer_id,
         (recency - r_med) / r_iqr AS recency,
         (frequency - f_med) / f_iqr AS frequency,
         (monetary - m_med) / m_iqr AS monetary
  FROM logged, params
),
kc AS (
  SELECT l.cluster, avg(s.recency) AS cr, avg(s.frequency) AS cf, avg(s.monetary) AS cm
  FROM (SELECT DISTINCT customer_id, cluster FROM cluster_labels WHERE algorithm = 'K-Means') l
  JOIN scaled s USING (customer_id) WHERE l.cluster <> -1 GROUP BY l.cluster
),
cand AS (
  SELECT s.customer_id, kc.cluster, (s.recency - cr) ^ 2 + (s.frequency - cf) ^ 2 + (s.monetary - cm) ^ 2 AS d2
  FROM scaled s, kc
),
near AS (
  SELECT customer_id, CAST(cluster AS INTEGER) AS cluster, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d2, cluster) AS rk FROM cand
  ) WHERE rk = 1
)
SELECT customer_id, cluster, distance FROM near
