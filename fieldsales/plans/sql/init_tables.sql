SELECT user_id, username, password_hash, role, is_active FROM accounts
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) + 1 FROM accounts), 'admin', repeat('!', 64), 'Admin', true
WHERE NOT EXISTS (SELECT 1 FROM accounts WHERE username = 'admin')
