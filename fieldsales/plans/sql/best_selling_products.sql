WITH g AS (
  SELECT product_name, sum(quantity) AS total_qty
  FROM invoices
  WHERE is_deleted = false
    AND created_at >= TIMESTAMP '2024-03-01 00:00:00' AND created_at < TIMESTAMP '2024-04-01 00:00:00'
  GROUP BY product_name),
r AS (
  SELECT product_name, CAST(total_qty AS BIGINT) AS total_qty,
         CAST(row_number() OVER (ORDER BY total_qty DESC, product_name COLLATE "C" ASC NULLS FIRST) AS INTEGER) AS position
  FROM g)
SELECT * FROM r WHERE position <= 5
