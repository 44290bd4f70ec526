WITH r AS (
  SELECT q.*,
    CASE WHEN q.user_id IS NULL OR q.user_id NOT IN (SELECT user_id FROM accounts) THEN 'not_found'
         WHEN q.is_active IS NULL THEN 'missing_field' END AS reject_reason
  FROM account_requests q WHERE q.action = 'activate'),
last AS (SELECT user_id, arg_max(is_active, seq) AS is_active FROM r WHERE reject_reason IS NULL GROUP BY user_id)
SELECT a.user_id, a.username, a.role,
       CASE WHEN l.user_id IS NOT NULL THEN l.is_active ELSE a.is_active END AS is_active
FROM accounts a LEFT JOIN last l ON l.user_id = a.user_id
