SELECT invoice_id, client_id, amount, quantity, created_at, notes, product_name, is_deleted, 'current' AS source
FROM invoices
UNION ALL
SELECT invoice_id, client_id, amount, quantity,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at,
       notes, '' AS product_name, false AS is_deleted, 'legacy' AS source
FROM invoices_legacy
