-- Non-null count, distinct count and most common value of each text column.
WITH long AS (
  SELECT 'invoice_no' AS column_name, invoice_no AS value FROM invoice_lines
  UNION ALL SELECT 'stock_code', stock_code FROM invoice_lines
  UNION ALL SELECT 'description', description FROM invoice_lines
  UNION ALL SELECT 'country', country FROM invoice_lines
),
counts AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counts
)
SELECT column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS "distinct",
       max(value) FILTER (WHERE rk = 1) AS top, CAST(max(n) FILTER (WHERE rk = 1) AS BIGINT) AS freq
FROM ranked GROUP BY column_name
