-- Box-plot figures of quantity and unit price.
WITH long AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM invoice_lines WHERE quantity IS NOT NULL
  UNION ALL SELECT 'unit_price', CAST(unit_price AS DOUBLE) FROM invoice_lines WHERE unit_price IS NOT NULL
),
q AS (
  SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM long GROUP BY column_name
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= lo AND x <= hi) AS whisker_low,
       max(x) FILTER (WHERE x >= lo AND x <= hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE x < lo OR x > hi) AS BIGINT) AS outliers
FROM long JOIN f USING (column_name)
GROUP BY f.column_name, q1, median, q3
