WITH g AS (
  SELECT s.rep_id AS user_id, coalesce(i.product_name, '') AS product_name,
         sum(i.quantity) AS total_qty, sum(i.amount) AS total_sales
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false
  GROUP BY 1, 2)
SELECT user_id, product_name, CAST(total_qty AS BIGINT) AS total_qty, CAST(total_sales AS DOUBLE) AS total_sales,
       CASE WHEN sum(total_qty) OVER (PARTITION BY user_id) <> 0
            THEN CAST(total_qty AS DOUBLE) / sum(total_qty) OVER (PARTITION BY user_id) END AS unit_share
FROM g
