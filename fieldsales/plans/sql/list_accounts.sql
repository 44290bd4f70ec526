SELECT user_id, username, role, is_active FROM accounts
