WITH r AS (
  SELECT client_id, quantity, unit_price,
    CASE WHEN product = '(unlisted product)' AND custom_product <> '' THEN custom_product ELSE product END AS resolved
  FROM invoice_requests),
now AS (SELECT client_id, amount, quantity FROM invoices WHERE is_deleted = false),
later AS (
  SELECT client_id, amount, quantity FROM invoices
  WHERE is_deleted = false AND invoice_id NOT IN (SELECT invoice_id FROM invoice_deletes)
  UNION ALL
  SELECT client_id, quantity * unit_price, quantity FROM r
  WHERE quantity > 0 AND unit_price >= 0 AND resolved <> '' AND client_id IN (SELECT client_id FROM shops)),
board AS (
  SELECT a.user_id, a.username, v.later, coalesce(sum(i.amount), 0) AS s, coalesce(sum(i.quantity), 0) AS q, count(i.client_id) AS n
  FROM accounts a CROSS JOIN (VALUES (false), (true)) v(later) LEFT JOIN shops h ON h.rep_id = a.user_id
  LEFT JOIN (SELECT *, false AS later FROM now UNION ALL SELECT *, true FROM later) i ON i.client_id = h.client_id AND i.later = v.later
  WHERE a.role = 'Rep' GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY later ORDER BY s DESC, user_id) AS position FROM board)
SELECT n.user_id, n.username, CAST(n.s AS DOUBLE) AS total_sales, CAST(n.q AS BIGINT) AS total_qty, CAST(n.n AS BIGINT) AS invoice_count,
       CAST(n.position AS INTEGER) AS position, CAST(o.position AS INTEGER) AS former_position, CAST(n.s - o.s AS DOUBLE) AS sales_change
FROM placed n JOIN placed o ON o.user_id = n.user_id AND n.later AND NOT o.later
