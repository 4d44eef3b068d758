-- The cleaning audit per calendar month of sale.
WITH tagged AS (
  SELECT strftime(invoice_date, '%Y-%m') AS month, customer_id,
         CASE WHEN customer_id IS NULL THEN 'no_customer'
              WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
              WHEN NOT (coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false)) THEN 'non_positive'
         END AS reason
  FROM invoice_lines
)
SELECT month,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE reason = 'no_customer') AS BIGINT) AS dropped_no_customer,
       CAST(count(*) FILTER (WHERE reason = 'cancellation') AS BIGINT) AS dropped_cancellation,
       CAST(count(*) FILTER (WHERE reason = 'non_positive') AS BIGINT) AS dropped_non_positive,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean_rows,
       CAST(count(DISTINCT customer_id) FILTER (WHERE reason IS NULL) AS BIGINT) AS customers
FROM tagged GROUP BY month
