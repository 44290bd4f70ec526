WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC NULLS LAST, invoice_id DESC) AS rn
  FROM invoices WHERE is_deleted = false),
per_rep AS (
  SELECT s.rep_id, sum(i.amount) AS s, sum(i.quantity) AS q, count(*) AS n
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  WHERE i.is_deleted = false GROUP BY s.rep_id)
SELECT s.rep_id, s.client_id, s.client_code, s.name, coalesce(s.location, '') AS location,
       r.invoice_id AS last_invoice_id, r.created_at AS last_created_at,
       CAST(coalesce(p.s, 0) AS DOUBLE) AS rep_sales, CAST(coalesce(p.q, 0) AS BIGINT) AS rep_qty,
       CAST(coalesce(p.n, 0) AS BIGINT) AS rep_invoices
FROM shops s
LEFT JOIN r ON r.client_id = s.client_id AND r.rn = 1
LEFT JOIN per_rep p ON p.rep_id = s.rep_id
WHERE s.rep_id IN (SELECT user_id FROM accounts WHERE role = 'Rep' AND is_active = true)
