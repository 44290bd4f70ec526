WITH m AS (
  SELECT l.attempt_id, min(a.user_id) AS user_id
  FROM login_attempts l JOIN accounts a
    ON a.username = l.username AND a.password_hash = l.password_hash AND a.is_active = true
  GROUP BY l.attempt_id)
SELECT l.attempt_id, m.user_id IS NOT NULL AS ok, m.user_id, a.role
FROM login_attempts l LEFT JOIN m ON m.attempt_id = l.attempt_id
LEFT JOIN accounts a ON a.user_id = m.user_id
