-- Moves between named K-Means segments of successive labelling runs.
WITH clean AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0, false)
),
labels AS (
  SELECT DISTINCT customer_id, assigned_at, cluster FROM cluster_labels WHERE algorithm = 'K-Means'
  UNION ALL
  SELECT DISTINCT customer_id, assigned_at, cluster FROM label_history h WHERE algorithm = 'K-Means'
    AND NOT EXISTS (SELECT 1 FROM cluster_labels c WHERE c.algorithm = 'K-Means' AND c.customer_id = h.customer_id AND c.assigned_at = h.assigned_at)
),
kept AS (SELECT * FROM labels WHERE cluster <> -1),
runs AS (SELECT DISTINCT assigned_at FROM kept),
snaps AS (SELECT assigned_at, max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM runs JOIN clean ON invoice_date < assigned_at GROUP BY assigned_at),
rfm AS (
  SELECT assigned_at, customer_id, floor((epoch_us(any_value(snapshot)) - epoch_us(max(invoice_date))) / 86400000000.0) AS recency,
         count(DISTINCT invoice_no) AS frequency, CAST(sum(total_price) AS DOUBLE) AS monetary
  FROM snaps JOIN clean ON invoice_date < assigned_at GROUP BY assigned_at, customer_id
),
prof AS (
  SELECT assigned_at, cluster, round_even(avg(recency) * 100, 0) / 100 AS r, round_even(avg(frequency) * 100, 0) / 100 AS f, round_even(avg(monetary) * 100, 0) / 100 AS m
  FROM kept JOIN rfm USING (assigned_at, customer_id) GROUP BY assigned_at, cluster
),
scored AS (
  SELECT *, (SELECT sum((q.r < p.r)::INT + (q.r = p.r)::INT / 2 + (q.f > p.f)::INT + (q.f = p.f)::INT / 2 + (q.m > p.m)::INT + (q.m = p.m)::INT / 2)
             FROM prof q WHERE q.assigned_at = p.assigned_at) AS score FROM prof p
),
names AS (
  SELECT assigned_at, cluster, (['Champions', 'Loyal Customers', 'Occasional Buyers', 'At-Risk Customers', 'Can''t Lose Them',
    'Hibernating', 'Lost Customers', 'Low Value / Lost'])[least(row_number() OVER (PARTITION BY assigned_at ORDER BY score, cluster), 8)] AS segment FROM scored
),
named AS (SELECT customer_id, assigned_at, coalesce(segment, 'Cluster ' || cluster) AS segment FROM kept LEFT JOIN names USING (assigned_at, cluster)),
steps AS (SELECT assigned_at AS from_run, lead(assigned_at) OVER (ORDER BY assigned_at) AS to_run FROM runs QUALIFY to_run IS NOT NULL),
a AS (SELECT from_run, to_run, customer_id, segment AS from_segment FROM steps JOIN named ON assigned_at = from_run),
b AS (SELECT from_run, to_run, customer_id, segment AS to_segment FROM steps JOIN named ON assigned_at = to_run),
moves AS (SELECT from_run, to_run, from_segment, to_segment, count(*) AS customers FROM a FULL JOIN b USING (from_run, to_run, customer_id) GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_run, to_run, from_segment) AS share FROM moves
