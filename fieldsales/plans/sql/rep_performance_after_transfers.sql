WITH req AS (SELECT * FROM rep_transfers WHERE offboard = false),
ok AS (
  SELECT r.old_rep_id, r.new_rep_id FROM req r
  WHERE (SELECT count(*) FROM req o WHERE o.old_rep_id = r.old_rep_id) = 1
    AND NOT EXISTS (SELECT 1 FROM req n WHERE n.new_rep_id = r.old_rep_id)),
moved AS (
  SELECT s.client_id, coalesce(ok.new_rep_id, s.rep_id) AS rep_id
  FROM shops s LEFT JOIN ok ON ok.old_rep_id = s.rep_id),
per_rep AS (
  SELECT m.rep_id, sum(i.amount) AS s, sum(i.quantity) AS q, count(*) AS n
  FROM invoices i JOIN moved m ON i.client_id = m.client_id
  WHERE i.is_deleted = false
  GROUP BY m.rep_id)
SELECT a.user_id, a.username,
       CAST(coalesce(p.s, 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(p.q, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(p.n, 0) AS BIGINT) AS invoice_count,
       CAST(row_number() OVER (ORDER BY coalesce(p.s, 0) DESC, a.user_id ASC) AS INTEGER) AS position
FROM accounts a LEFT JOIN per_rep p ON p.rep_id = a.user_id
WHERE a.role = 'Rep'
