-- First and last five invoice lines in time order.
WITH head AS (
  SELECT * FROM invoice_lines
  ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
           quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST
  LIMIT 5
),
tail AS (
  SELECT * FROM invoice_lines
  ORDER BY invoice_date DESC NULLS LAST, invoice_no DESC NULLS LAST, stock_code DESC NULLS LAST, description DESC NULLS LAST,
           quantity DESC NULLS LAST, unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, country DESC NULLS LAST
  LIMIT 5
)
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
       description NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS pos,
       invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM head
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
       description NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER),
       invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM tail
