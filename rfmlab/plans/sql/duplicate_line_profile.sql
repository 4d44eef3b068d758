-- Invoice lines present more than once, with their number of copies.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) >= 2
