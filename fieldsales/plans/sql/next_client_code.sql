SELECT printf('C%03d', coalesce(max(CAST(substr(client_code, 2) AS HUGEINT)), 0) + 1) AS next_code
FROM shops WHERE regexp_full_match(client_code, 'C[0-9]+')
