-- Purchases by identified customers with exact line totals.
WITH clean AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0, false)
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, total_price FROM clean
