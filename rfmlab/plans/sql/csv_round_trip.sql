-- The invoice export, unchanged (what a CSV write and typed read must give back).
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM invoice_lines
