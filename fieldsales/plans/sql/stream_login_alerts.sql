WITH f AS (
  SELECT l.username, time_bucket(INTERVAL 10 MINUTE, l.attempted_at) AS window_start
  FROM login_attempts l
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.username = l.username
                    AND a.password_hash = l.password_hash AND a.is_active = true))
SELECT username, window_start, CAST(count(*) AS BIGINT) AS failures
FROM f GROUP BY 1, 2 HAVING count(*) >= 5
