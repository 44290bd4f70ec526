WITH last AS (
  SELECT client_id, max(created_at) AS last_at
  FROM invoices
  WHERE is_deleted = false AND created_at < TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY client_id)
SELECT s.client_id, s.rep_id, l.last_at,
       CAST(DATE '2024-06-30' - CAST(l.last_at AS DATE) AS INTEGER) AS idle_days
FROM shops s LEFT JOIN last l ON l.client_id = s.client_id
WHERE l.last_at IS NULL OR l.last_at < TIMESTAMP '2024-05-01 00:00:00'
