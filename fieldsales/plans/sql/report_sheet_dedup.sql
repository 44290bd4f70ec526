SELECT sheet_name, invoice_id, created_at, client_name, product_name, quantity, amount, rep_name, uploaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM report_sheet
GROUP BY ALL
