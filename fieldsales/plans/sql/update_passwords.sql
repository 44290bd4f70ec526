SELECT seq, reject_reason IS NULL AS ok, reject_reason FROM (
  SELECT seq,
    CASE
      WHEN user_id IS NULL OR password IS NULL OR password = '' THEN 'missing_field'
      WHEN length(password) < 8 THEN 'too_short'
      WHEN NOT regexp_matches(password, '[A-Z]') THEN 'no_upper'
      WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit'
      WHEN NOT regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN 'no_symbol'
      WHEN user_id NOT IN (SELECT user_id FROM accounts) THEN 'not_found'
    END AS reject_reason
  FROM account_requests WHERE action = 'password')
