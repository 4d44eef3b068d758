-- Per column of the invoice export: type, nulls and, for numeric columns, descriptive statistics.
WITH n AS (SELECT count(*) AS row_count FROM invoice_lines)
SELECT 'invoice_no' AS column_name, 'string' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(invoice_no) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(invoice_no) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(invoice_no)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM invoice_lines, n
UNION ALL
SELECT 'stock_code' AS column_name, 'string' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(stock_code) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(stock_code) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(stock_code)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM invoice_lines, n
UNION ALL
SELECT 'description' AS column_name, 'string' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(description) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(description) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(description)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM invoice_lines, n
UNION ALL
SELECT 'quantity' AS column_name, 'int' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(quantity) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(quantity) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(quantity)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, round_even(avg(CAST(quantity AS DOUBLE)) * 100, 0) / 100 AS mean, round_even(stddev_samp(CAST(quantity AS DOUBLE)) * 100, 0) / 100 AS stddev, round_even(min(CAST(quantity AS DOUBLE)) * 100, 0) / 100 AS min, round_even(quantile_cont(CAST(quantity AS DOUBLE), 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(CAST(quantity AS DOUBLE), 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(CAST(quantity AS DOUBLE), 0.75) * 100, 0) / 100 AS p75, round_even(max(CAST(quantity AS DOUBLE)) * 100, 0) / 100 AS max FROM invoice_lines, n
UNION ALL
SELECT 'invoice_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(invoice_date) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(invoice_date) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(invoice_date)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM invoice_lines, n
UNION ALL
SELECT 'unit_price' AS column_name, 'decimal(18,4)' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(unit_price) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(unit_price) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(unit_price)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, round_even(avg(CAST(unit_price AS DOUBLE)) * 100, 0) / 100 AS mean, round_even(stddev_samp(CAST(unit_price AS DOUBLE)) * 100, 0) / 100 AS stddev, round_even(min(CAST(unit_price AS DOUBLE)) * 100, 0) / 100 AS min, round_even(quantile_cont(CAST(unit_price AS DOUBLE), 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(CAST(unit_price AS DOUBLE), 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(CAST(unit_price AS DOUBLE), 0.75) * 100, 0) / 100 AS p75, round_even(max(CAST(unit_price AS DOUBLE)) * 100, 0) / 100 AS max FROM invoice_lines, n
UNION ALL
SELECT 'customer_id' AS column_name, 'bigint' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(customer_id) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(customer_id) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(customer_id)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, round_even(avg(CAST(customer_id AS DOUBLE)) * 100, 0) / 100 AS mean, round_even(stddev_samp(CAST(customer_id AS DOUBLE)) * 100, 0) / 100 AS stddev, round_even(min(CAST(customer_id AS DOUBLE)) * 100, 0) / 100 AS min, round_even(quantile_cont(CAST(customer_id AS DOUBLE), 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(CAST(customer_id AS DOUBLE), 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(CAST(customer_id AS DOUBLE), 0.75) * 100, 0) / 100 AS p75, round_even(max(CAST(customer_id AS DOUBLE)) * 100, 0) / 100 AS max FROM invoice_lines, n
UNION ALL
SELECT 'country' AS column_name, 'string' AS data_type, CAST(max(n.row_count) AS BIGINT) AS row_count, CAST(count(country) AS BIGINT) AS non_null, CAST(max(n.row_count) - count(country) AS BIGINT) AS null_count, round_even((max(n.row_count) - count(country)) * 100.0 / max(n.row_count) * 100, 0) / 100 AS null_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM invoice_lines, n
