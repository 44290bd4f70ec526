WITH periods(first_day, last_day) AS (
  VALUES (DATE '2026-06-30', DATE '2026-06-30'), (DATE '2026-06-23', DATE '2026-06-30'),
         (DATE '2026-05-31', DATE '2026-06-30')),
f AS (
  SELECT i.*, s.name AS client_name, a.username AS rep_name, a.role, p.first_day, p.last_day
  FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id
  JOIN periods p ON CAST(i.created_at AS DATE) BETWEEN p.first_day AND p.last_day
  WHERE i.is_deleted = false),
named AS (
  SELECT 'all' AS who, f.* FROM f
  UNION ALL
  SELECT rep_name, f.* FROM f WHERE role = 'Rep' AND rep_name <> 'all')
SELECT 'report_' || who || '_' || strftime(first_day, '%Y-%m-%d') || '_to_' || strftime(last_day, '%Y-%m-%d')
         AS sheet_name,
       invoice_id, created_at, client_name, product_name, quantity, amount, rep_name,
       '2026-06-30 18:00:00' AS uploaded_at
FROM named
