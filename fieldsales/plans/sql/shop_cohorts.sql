WITH a AS (
  SELECT client_id, strftime(created_at, '%Y-%m') AS month, sum(amount) AS s
  FROM invoices
  WHERE is_deleted = false AND created_at IS NOT NULL AND client_id IN (SELECT client_id FROM shops)
  GROUP BY 1, 2),
f AS (SELECT client_id, min(month) AS cohort_month FROM a GROUP BY client_id)
SELECT f.cohort_month, a.month,
       CAST((CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 6, 2) AS INTEGER))
          - (CAST(substr(f.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort_month, 6, 2) AS INTEGER))
            AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_shops, CAST(sum(a.s) AS DOUBLE) AS total_sales
FROM a JOIN f ON f.client_id = a.client_id
GROUP BY 1, 2
