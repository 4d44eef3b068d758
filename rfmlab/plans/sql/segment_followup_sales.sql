-- Later buyers and revenue of each published cluster.
WITH labels AS (SELECT DISTINCT algorithm, customer_id, cluster, assigned_at FROM cluster_labels),
events AS (SELECT * FROM till_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
sales AS (
  SELECT customer_id, invoice_date, CAST(quantity * unit_price AS DECIMAL(29,4)) AS spend FROM events
  WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_no, 'C'), false) AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false)
)
SELECT algorithm, cluster, count(DISTINCT l.customer_id) AS customers, count(DISTINCT s.customer_id) AS buyers,
       100 * count(DISTINCT s.customer_id) / count(DISTINCT l.customer_id) AS buyer_pct, CAST(coalesce(sum(spend), 0) AS DECIMAL(38,4)) AS revenue
FROM labels l LEFT JOIN sales s ON s.customer_id = l.customer_id AND s.invoice_date > l.assigned_at
GROUP BY algorithm, cluster
