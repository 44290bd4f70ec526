WITH per_shop AS (
  SELECT client_id, sum(amount) AS total_sales FROM invoices WHERE is_deleted = false GROUP BY client_id),
owned AS (
  SELECT s.rep_id AS user_id, s.client_id, p.total_sales
  FROM shops s JOIN accounts a ON s.rep_id = a.user_id JOIN per_shop p ON p.client_id = s.client_id),
r AS (
  SELECT user_id, client_id, CAST(total_sales AS DOUBLE) AS total_sales,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_sales DESC, client_id ASC) AS INTEGER) AS position
  FROM owned)
SELECT * FROM r WHERE position <= 5
