WITH req AS (SELECT * FROM rep_transfers WHERE offboard = false),
ok AS (
  SELECT r.old_rep_id, r.new_rep_id FROM req r
  WHERE (SELECT count(*) FROM req o WHERE o.old_rep_id = r.old_rep_id) = 1
    AND NOT EXISTS (SELECT 1 FROM req n WHERE n.new_rep_id = r.old_rep_id))
SELECT s.client_id, s.name, s.phone, s.address, coalesce(ok.new_rep_id, s.rep_id) AS rep_id,
       s.client_code, s.location
FROM shops s LEFT JOIN ok ON ok.old_rep_id = s.rep_id
