SELECT i.invoice_id, i.created_at, s.name AS client_name, i.product_name, i.quantity, i.amount,
       a.username AS rep_name, '2024-04-01 00:00:00' AS uploaded_at
FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id WHERE i.is_deleted = false
  AND i.created_at >= TIMESTAMP '2024-03-01 00:00:00' AND i.created_at < TIMESTAMP '2024-04-01 00:00:00'
