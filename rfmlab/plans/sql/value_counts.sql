-- Rows per non-null value of each text column of the invoice export.
WITH long AS (
  SELECT 'invoice_no' AS column_name, invoice_no AS value FROM invoice_lines
  UNION ALL SELECT 'stock_code', stock_code FROM invoice_lines
  UNION ALL SELECT 'description', description FROM invoice_lines
  UNION ALL SELECT 'country', country FROM invoice_lines
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n
FROM long WHERE value IS NOT NULL
GROUP BY column_name, value
ORDER BY column_name, n DESC, value
