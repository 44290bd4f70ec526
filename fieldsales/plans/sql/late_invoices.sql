WITH h AS (
  SELECT invoice_id, created_at,
         max(created_at) OVER (ORDER BY invoice_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM invoices)
SELECT invoice_id, created_at, high_water,
       CAST(date_diff('microsecond', created_at, high_water) AS BIGINT) AS lag_micros
FROM h
WHERE created_at IS NOT NULL AND high_water IS NOT NULL
  AND date_diff('microsecond', created_at, high_water) > 86400000000
