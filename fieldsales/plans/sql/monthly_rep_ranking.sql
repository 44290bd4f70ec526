WITH m AS (
  SELECT s.rep_id AS user_id, strftime(i.created_at, '%Y-%m') AS month, sum(i.amount) AS month_sales
  FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false AND i.created_at IS NOT NULL
  GROUP BY 1, 2)
SELECT month, user_id, CAST(month_sales AS DOUBLE) AS month_sales,
       CAST(row_number() OVER (PARTITION BY month ORDER BY month_sales DESC, user_id ASC) AS INTEGER) AS position,
       CASE WHEN sum(month_sales) OVER (PARTITION BY month) <> 0
            THEN month_sales / sum(month_sales) OVER (PARTITION BY month) END AS sales_share
FROM m
