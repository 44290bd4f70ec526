WITH m AS (
  SELECT s.rep_id AS user_id, strftime(i.created_at, '%Y-%m') AS month, sum(i.amount) AS month_sales
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false AND i.created_at IS NOT NULL
  GROUP BY 1, 2)
SELECT m.user_id, m.month, CAST(m.month_sales AS DOUBLE) AS month_sales,
       CAST(coalesce(p.month_sales, 0) AS DOUBLE) AS prev_sales,
       CAST(CASE WHEN coalesce(p.month_sales, 0) <> 0
            THEN (m.month_sales - p.month_sales) / p.month_sales END AS DOUBLE) AS growth
FROM m LEFT JOIN m p ON p.user_id = m.user_id
  AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
