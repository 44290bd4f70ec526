SELECT client_id, name, phone, address, client_code, coalesce(location, '') AS location, rep_id
FROM shops WHERE client_id IN (SELECT client_id FROM invoice_requests WHERE client_id IS NOT NULL)
