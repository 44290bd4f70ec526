SELECT user_id, username FROM accounts WHERE role = 'Rep' AND is_active = true
