WITH r AS (
  SELECT seq,
         CASE WHEN name IS NULL OR name = '' OR address IS NULL OR address = '' OR rep_id IS NULL
              THEN 'missing_field' END AS reject_reason
  FROM shop_requests WHERE action = 'add'),
k AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM r WHERE reject_reason IS NULL),
base AS (
  SELECT (SELECT coalesce(max(client_id), 0) FROM shops) AS max_id,
         (SELECT coalesce(max(CAST(substr(client_code, 2) AS HUGEINT)), 0) FROM shops
           WHERE regexp_full_match(client_code, 'C[0-9]+')) AS max_code)
SELECT r.seq, r.reject_reason IS NULL AS ok, r.reject_reason,
       CAST(base.max_id + k.k AS BIGINT) AS client_id,
       CASE WHEN k.k IS NOT NULL THEN printf('C%03d', CAST(base.max_code + k.k AS BIGINT)) END AS client_code
FROM r LEFT JOIN k ON k.seq = r.seq CROSS JOIN base
