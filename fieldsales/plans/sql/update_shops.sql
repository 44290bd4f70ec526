WITH r AS (
  SELECT q.*,
         CASE WHEN q.client_id IS NULL OR q.client_id NOT IN (SELECT client_id FROM shops) THEN 'not_found'
              WHEN q.name IS NULL OR q.address IS NULL THEN 'missing_field' END AS reject_reason
  FROM shop_requests q WHERE q.action = 'update'),
a AS (SELECT * FROM r WHERE reject_reason IS NULL),
last_all AS (SELECT client_id, arg_max(name, seq) AS name, arg_max(phone, seq) AS phone,
                    arg_max(address, seq) AS address, max(seq) AS s FROM a GROUP BY client_id),
last_loc AS (SELECT client_id, arg_max(location, seq) AS location FROM a WHERE location IS NOT NULL GROUP BY client_id),
last_rep AS (SELECT client_id, arg_max(rep_id, seq) AS rep_id FROM a WHERE rep_id IS NOT NULL GROUP BY client_id)
SELECT s.client_id,
       CASE WHEN la.s IS NOT NULL THEN la.name ELSE s.name END AS name,
       CASE WHEN la.s IS NOT NULL THEN la.phone ELSE s.phone END AS phone,
       CASE WHEN la.s IS NOT NULL THEN la.address ELSE s.address END AS address,
       coalesce(lr.rep_id, s.rep_id) AS rep_id,
       s.client_code,
       coalesce(ll.location, s.location) AS location
FROM shops s
LEFT JOIN last_all la ON la.client_id = s.client_id
LEFT JOIN last_loc ll ON ll.client_id = s.client_id
LEFT JOIN last_rep lr ON lr.client_id = s.client_id
