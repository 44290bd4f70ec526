SELECT s.client_id, s.name, s.phone, s.address, s.client_code, coalesce(s.location, '') AS location,
       a.username AS rep_name, s.rep_id
FROM shops s JOIN accounts a ON s.rep_id = a.user_id
ORDER BY s.client_id LIMIT 20 OFFSET 0
