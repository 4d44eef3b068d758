-- Thirty-bin equal-width histograms of the raw numeric columns.
WITH long AS (SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM invoice_lines UNION ALL SELECT 'unit_price', CAST(unit_price AS DOUBLE) FROM invoice_lines UNION ALL SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines),
b0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM long WHERE x IS NOT NULL GROUP BY column_name),
b AS (
  SELECT column_name,
         CASE WHEN hi0 > lo0 THEN lo0 ELSE lo0 - 0.5 END AS lo,
         CASE WHEN hi0 > lo0 THEN hi0 ELSE hi0 + 0.5 END AS hi
  FROM b0
),
bw AS (SELECT *, (hi - lo) / 30.0 AS w FROM b),
g AS (SELECT long.column_name, x, lo, w, CAST(floor((x - lo) / w) AS INTEGER) AS guess FROM long JOIN bw USING (column_name) WHERE x IS NOT NULL),
binned AS (
  SELECT column_name, least(greatest(CASE WHEN x < lo + guess * w THEN guess - 1
                                  WHEN x >= lo + (guess + 1) * w THEN guess + 1
                                  ELSE guess END, 0), 30 - 1) AS bin
  FROM g
),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY column_name, bin),
grid AS (SELECT column_name, lo, w, CAST(unnest(range(0, 30)) AS INTEGER) AS bin FROM bw)
SELECT grid.column_name, CAST(grid.bin AS INTEGER) AS bin, lo + grid.bin * w AS bin_start, lo + (grid.bin + 1) * w AS bin_end,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN counts ON grid.column_name = counts.column_name AND grid.bin = counts.bin
