WITH req AS (SELECT * FROM rep_transfers WHERE offboard = true),
r AS (
  SELECT q.seq, q.old_rep_id,
    CASE
      WHEN q.acting_user_id = q.old_rep_id THEN 'self_delete'
      WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = q.old_rep_id AND a.role = 'Rep') THEN 'not_a_rep'
      WHEN q.new_rep_id = q.old_rep_id OR NOT EXISTS (
        SELECT 1 FROM accounts a WHERE a.user_id = q.new_rep_id AND a.role = 'Rep' AND a.is_active = true)
        THEN 'invalid_target'
      WHEN (SELECT count(*) FROM req o WHERE o.old_rep_id = q.old_rep_id) > 1
        OR EXISTS (SELECT 1 FROM req n WHERE n.new_rep_id = q.old_rep_id) THEN 'ambiguous_mapping'
    END AS reject_reason
  FROM req q)
SELECT r.seq, r.reject_reason IS NULL AS ok, r.reject_reason,
       CASE WHEN r.reject_reason IS NULL
            THEN CAST((SELECT count(*) FROM shops s WHERE s.rep_id = r.old_rep_id) AS BIGINT) END AS moved_shops
FROM r
