WITH c AS (
  SELECT client_id, client_code, coalesce(regexp_full_match(client_code, 'C[0-9]+'), false) AS ok,
         CASE WHEN regexp_full_match(client_code, 'C[0-9]+') THEN CAST(substr(client_code, 2) AS HUGEINT) END AS num
  FROM shops)
SELECT client_id, client_code, 'malformed' AS problem, CAST(NULL AS BIGINT) AS number FROM c WHERE NOT ok
UNION ALL
SELECT client_id, client_code, 'duplicate_number' AS problem, CAST(num AS BIGINT) AS number FROM c
WHERE ok AND num IN (SELECT num FROM c WHERE ok GROUP BY num HAVING count(*) > 1)
