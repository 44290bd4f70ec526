WITH g AS (
  SELECT coalesce(i.product_name, '') AS product_name, sum(i.quantity) AS total_qty
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false
  GROUP BY 1),
r AS (
  SELECT product_name, CAST(total_qty AS BIGINT) AS total_qty,
         CAST(row_number() OVER (ORDER BY total_qty DESC, product_name COLLATE "C" ASC) AS INTEGER) AS position
  FROM g)
SELECT * FROM r WHERE position <= 10
