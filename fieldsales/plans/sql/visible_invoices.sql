SELECT v.user_id AS viewer_id, i.invoice_id
FROM accounts v JOIN invoices i ON i.is_deleted = false
WHERE v.is_active = true AND v.role = 'Admin'
UNION ALL
SELECT v.user_id AS viewer_id, i.invoice_id
FROM accounts v JOIN shops s ON s.rep_id = v.user_id JOIN invoices i ON i.client_id = s.client_id
WHERE v.is_active = true AND v.role = 'Rep' AND i.is_deleted = false
