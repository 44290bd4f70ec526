WITH q AS (
  SELECT r.*, (SELECT count(*) FROM shops s WHERE s.rep_id = r.user_id) AS owned
  FROM account_requests r WHERE r.action = 'delete'),
d AS (
  SELECT seq, owned,
    CASE WHEN acting_user_id = user_id THEN 'self_delete'
         WHEN owned > 0 THEN 'has_clients'
         WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM accounts) THEN 'not_found' END AS reject_reason
  FROM q)
SELECT seq, reject_reason IS NULL AS ok, reject_reason,
       CASE WHEN reject_reason = 'has_clients' THEN CAST(owned AS BIGINT) END AS shop_count
FROM d
