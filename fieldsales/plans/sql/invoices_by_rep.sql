SELECT s.rep_id, i.invoice_id, s.name AS client_name, i.created_at, i.amount, i.quantity, i.product_name, i.notes,
       CAST(row_number() OVER (PARTITION BY s.rep_id ORDER BY i.created_at DESC NULLS LAST, i.invoice_id DESC) AS BIGINT) AS row_rank
FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id WHERE i.is_deleted = false
