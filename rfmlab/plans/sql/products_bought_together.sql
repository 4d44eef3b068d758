-- Pairs of products that share an invoice.
WITH clean AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_price
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0, false)
),
items AS (SELECT DISTINCT invoice_no, stock_code AS p FROM clean WHERE invoice_no IS NOT NULL),
single AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS baskets FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.p < b.p GROUP BY ALL),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items)
SELECT a AS product_a, b AS product_b, baskets, baskets / total.n AS support, baskets / x.n AS confidence_ab, baskets / y.n AS confidence_ba,
       baskets / total.n * total.n * total.n / (x.n * y.n) AS lift
FROM pairs JOIN single x ON a = x.p JOIN single y ON b = y.p, total
