WITH d AS (
  SELECT DISTINCT client_id, CAST(created_at AS DATE) AS day FROM invoices
  WHERE is_deleted = false AND created_at IS NOT NULL
    AND client_id IN (SELECT client_id FROM shops)),
g AS (SELECT client_id, count(*) AS n, min(day) AS f, max(day) AS l FROM d GROUP BY client_id)
SELECT client_id, CAST(n - 1 AS BIGINT) AS gaps, CAST((l - f) AS DOUBLE) / (n - 1) AS mean_gap_days
FROM g WHERE n >= 2
