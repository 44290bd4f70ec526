WITH RECURSIVE texts AS (
  SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
         trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g')) AS n,
         trim(regexp_replace(lower(nfc_normalize(address)), '[ \t\r\n]+', ' ', 'g')) AS a
  FROM shops),
keys AS (
  SELECT client_id, right(digits, 10) AS k FROM texts WHERE length(digits) >= 10
  UNION ALL
  SELECT client_id, n || chr(10) || a FROM texts WHERE n <> '' AND a <> ''),
links AS (SELECT DISTINCT x.client_id AS a, y.client_id AS b FROM keys x JOIN keys y ON x.k = y.k),
reach(id, other) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.id, l.b FROM reach r JOIN links l ON r.other = l.a)
SELECT id AS client_id, min(other) AS keeper_id, count(*) AS group_size
FROM reach GROUP BY id HAVING count(*) > 1
