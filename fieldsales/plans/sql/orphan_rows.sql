SELECT 'invoice_without_shop' AS kind, invoice_id AS row_id, client_id AS missing_ref
FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.client_id = i.client_id)
UNION ALL
SELECT 'shop_without_rep' AS kind, client_id AS row_id, rep_id AS missing_ref
FROM shops s WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = s.rep_id)
