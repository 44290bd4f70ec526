-- All changes of owner in one order, applied one by one to the table of shops.
WITH RECURSIVE changes AS (
  SELECT row_number() OVER (ORDER BY moment, kind, seq) AS n, * FROM (
    SELECT requested_at AS moment, 0 AS kind, seq, old_rep_id, NULL AS client_id, new_rep_id AS rep_id FROM rep_transfers
    UNION ALL
    SELECT requested_at, 1, seq, NULL, client_id, rep_id FROM shop_requests
    WHERE action = 'update' AND name IS NOT NULL AND address IS NOT NULL AND rep_id IS NOT NULL)),
owners(n, client_id, owner) AS (
  SELECT CAST(0 AS BIGINT), client_id, rep_id FROM shops
  UNION ALL
  SELECT c.n, o.client_id, CASE WHEN c.old_rep_id = o.owner OR c.client_id = o.client_id THEN c.rep_id ELSE o.owner END
  FROM owners o JOIN changes c ON c.n = o.n + 1),
live AS (
  SELECT i.*, (SELECT count(*) FROM changes c WHERE c.moment <= i.created_at) AS n
  FROM invoices i WHERE i.is_deleted = false)
SELECT CASE WHEN l.created_at IS NOT NULL THEN o.owner END AS rep_id, strftime(l.created_at, '%Y-%m') AS month,
       CAST(sum(l.amount) AS DOUBLE) AS total_sales, CAST(sum(l.quantity) AS BIGINT) AS total_qty,
       count(*) AS invoice_count
FROM live l LEFT JOIN owners o ON o.n = l.n AND o.client_id = l.client_id
GROUP BY 1, 2
