SELECT l.username, CAST(l.attempted_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM accounts a WHERE a.username = l.username AND a.password_hash = l.password_hash
           AND a.is_active = true)) AS BIGINT) AS failures
FROM login_attempts l
GROUP BY 1, 2
