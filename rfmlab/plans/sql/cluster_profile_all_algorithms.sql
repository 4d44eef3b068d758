-- Profile and names of every published labelling.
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
lr AS (
  SELECT l.algorithm, l.customer_id, l.cluster, rfm.recency, rfm.frequency, rfm.monetary
  FROM (SELECT DISTINCT algorithm, customer_id, cluster FROM cluster_labels) l JOIN rfm USING (customer_id)
),
prof0 AS (
  SELECT algorithm, cluster,
         round_even(avg(recency) * 100, 0) / 100 AS recency,
         round_even(avg(frequency) * 100, 0) / 100 AS frequency,
         round_even(avg(monetary) * 100, 0) / 100 AS monetary,
         CAST(count(*) AS BIGINT) AS customer_count
  FROM lr WHERE cluster <> -1 GROUP BY algorithm, cluster
),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY algorithm ORDER BY recency ASC) + (count(*) OVER (PARTITION BY algorithm, recency) - 1) / 2.0
    + rank() OVER (PARTITION BY algorithm ORDER BY frequency DESC) + (count(*) OVER (PARTITION BY algorithm, frequency) - 1) / 2.0
    + rank() OVER (PARTITION BY algorithm ORDER BY monetary DESC) + (count(*) OVER (PARTITION BY algorithm, monetary) - 1) / 2.0 AS score
  FROM prof0
),
prof AS (
  SELECT algorithm, cluster, recency, frequency, monetary, customer_count,
    (['Champions', 'Loyal Customers', 'Occasional Buyers', 'At-Risk Customers', 'Can''t Lose Them',
      'Hibernating', 'Lost Customers', 'Low Value / Lost'])[least(row_number() OVER (PARTITION BY algorithm ORDER BY score, cluster), 8)] AS segment
  FROM ranked
)
SELECT algorithm, cluster, recency, frequency, monetary, customer_count, segment FROM prof ORDER BY algorithm, monetary DESC, cluster
