SELECT invoice_id, created_at, client_name, product_name, quantity, amount, rep_name
FROM report_sheet WHERE sheet_name = 'sales_sync'
UNION ALL
SELECT i.invoice_id,
       CASE WHEN microsecond(i.created_at) % 1000000 = 0 THEN strftime(i.created_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(i.created_at, '%Y-%m-%d %H:%M:%S.%f') END AS created_at,
       s.name AS client_name, i.product_name, i.quantity, i.amount, a.username AS rep_name
FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id WHERE i.is_deleted = false
  AND i.created_at >= TIMESTAMP '2024-03-01 00:00:00' AND i.created_at < TIMESTAMP '2024-04-01 00:00:00'
