WITH g AS (
  SELECT client_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n,
         sum(quantity) AS q, sum(amount) AS s
  FROM invoices WHERE is_deleted = false GROUP BY client_id)
SELECT s.client_id, s.rep_id, g.first_at, g.last_at,
       CAST(coalesce(g.n, 0) AS BIGINT) AS invoice_count,
       CAST(coalesce(g.q, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(g.s, 0) AS DOUBLE) AS total_sales
FROM shops s LEFT JOIN g ON g.client_id = s.client_id
