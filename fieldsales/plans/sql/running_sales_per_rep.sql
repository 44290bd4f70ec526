WITH m AS (
  SELECT s.rep_id AS user_id, strftime(i.created_at, '%Y-%m') AS month, sum(i.amount) AS month_sales
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false AND i.created_at IS NOT NULL
  GROUP BY 1, 2)
SELECT user_id, month, CAST(month_sales AS DOUBLE) AS month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY user_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales
FROM m
