SELECT invoice_id, created_at, client_name, product_name, quantity, amount, rep_name, uploaded_at
FROM report_sheet WHERE sheet_name = 'sales_sync'
