WITH presets(preset, first_day) AS (
  VALUES ('daily', DATE '2024-06-30'), ('weekly', DATE '2024-06-23'), ('monthly', DATE '2024-05-31')),
hits AS (
  SELECT p.preset, s.rep_id, i.amount, i.quantity
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN presets p ON CAST(i.created_at AS DATE) BETWEEN p.first_day AND DATE '2024-06-30'
  WHERE i.is_deleted = false),
g AS (SELECT preset, rep_id, sum(amount) AS s, sum(quantity) AS q, count(*) AS n FROM hits GROUP BY 1, 2)
SELECT a.user_id, p.preset,
       CAST(coalesce(g.s, 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(g.q, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(g.n, 0) AS BIGINT) AS invoice_count
FROM accounts a CROSS JOIN presets p
LEFT JOIN g ON g.rep_id = a.user_id AND g.preset = p.preset
WHERE a.role = 'Rep'
