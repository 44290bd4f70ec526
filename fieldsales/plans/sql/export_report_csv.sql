SELECT i.invoice_id, s.name AS client_name, i.amount, i.quantity, i.created_at, i.notes, i.product_name,
       a.username AS rep_name
FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id WHERE i.is_deleted = false
  AND i.created_at >= TIMESTAMP '2024-03-01 00:00:00' AND i.created_at < TIMESTAMP '2024-04-01 00:00:00'
