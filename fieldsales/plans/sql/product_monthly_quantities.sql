SELECT strftime(created_at, '%Y-%m') AS month, product_name,
       CAST(sum(quantity) AS BIGINT) AS total_qty, CAST(sum(amount) AS DOUBLE) AS total_sales
FROM invoices
WHERE is_deleted = false AND created_at IS NOT NULL
GROUP BY 1, 2
