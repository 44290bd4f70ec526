WITH q AS (SELECT * FROM account_requests WHERE action = 'create'),
p AS (
  SELECT q.*,
    CASE
      WHEN username IS NULL OR username = '' OR password IS NULL OR password = '' THEN 'missing_field'
      WHEN length(password) < 8 THEN 'too_short'
      WHEN NOT regexp_matches(password, '[A-Z]') THEN 'no_upper'
      WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit'
      WHEN NOT regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN 'no_symbol'
      WHEN role IS NULL OR role NOT IN ('Admin', 'Rep') THEN 'invalid_role'
    END AS pre
  FROM q),
d AS (
  SELECT p.*,
    CASE WHEN pre IS NOT NULL THEN pre
         WHEN username IN (SELECT username FROM accounts) THEN 'duplicate_username'
         WHEN seq <> min(CASE WHEN pre IS NULL THEN seq END) OVER (PARTITION BY username) THEN 'duplicate_username'
    END AS reject_reason
  FROM p),
k AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM d WHERE reject_reason IS NULL)
SELECT d.seq, d.reject_reason IS NULL AS ok, d.reject_reason,
       CAST(greatest((SELECT coalesce(max(user_id), 0) FROM accounts),
                     (SELECT coalesce(max(last_user_id), 0) FROM account_id_marks)) + k.k AS BIGINT) AS user_id
FROM d LEFT JOIN k ON k.seq = d.seq
