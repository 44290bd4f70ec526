WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC NULLS LAST, invoice_id DESC) AS rn
  FROM invoices WHERE is_deleted = false)
SELECT s.client_id, r.invoice_id, r.created_at, r.product_name, r.quantity, r.amount, r.notes
FROM shops s LEFT JOIN r ON r.client_id = s.client_id AND r.rn = 1
