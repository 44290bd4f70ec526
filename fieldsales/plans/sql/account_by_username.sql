SELECT l.attempt_id, a.user_id, a.role, a.is_active
FROM login_attempts l LEFT JOIN accounts a ON a.username = l.username
