WITH per_rep AS (
  SELECT s.rep_id, sum(i.amount) AS s, sum(i.quantity) AS q, count(*) AS n
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  WHERE i.is_deleted = false
  GROUP BY s.rep_id)
SELECT a.user_id, a.username,
       CAST(coalesce(p.s, 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(p.q, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(p.n, 0) AS BIGINT) AS invoice_count,
       CAST(row_number() OVER (ORDER BY coalesce(p.s, 0) DESC, a.user_id ASC) AS INTEGER) AS position
FROM accounts a LEFT JOIN per_rep p ON p.rep_id = a.user_id
WHERE a.role = 'Rep'
