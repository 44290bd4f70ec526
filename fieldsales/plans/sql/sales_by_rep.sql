WITH g AS (
  SELECT a.username, sum(i.amount) AS total_sales
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false
  GROUP BY a.username)
SELECT username, CAST(total_sales AS DOUBLE) AS total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, username COLLATE "C" ASC) AS INTEGER) AS position
FROM g
