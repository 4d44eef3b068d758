-- Customers per pair of clusters from two different published labellings.
WITH lab AS (SELECT DISTINCT algorithm, customer_id, cluster FROM cluster_labels)
SELECT a.algorithm AS algorithm_a, a.cluster AS cluster_a, b.algorithm AS algorithm_b, b.cluster AS cluster_b,
       CAST(count(*) AS BIGINT) AS customers
FROM lab a JOIN lab b ON a.customer_id = b.customer_id AND a.algorithm < b.algorithm
GROUP BY ALL
