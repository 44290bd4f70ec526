SELECT i.invoice_id, i.created_at, i.amount, i.product_name, s.name AS client_name, a.username AS rep_name,
       CAST(row_number() OVER (ORDER BY i.created_at DESC NULLS LAST, i.invoice_id DESC) AS BIGINT) AS row_rank
FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id WHERE i.is_deleted = false
