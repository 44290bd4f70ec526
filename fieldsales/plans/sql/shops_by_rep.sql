SELECT client_id, name, phone, address, client_code, coalesce(location, '') AS location, rep_id FROM shops
