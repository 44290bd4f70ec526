SELECT s.rep_id AS user_id, CAST(i.created_at AS DATE) AS day, CAST(sum(i.amount) AS DOUBLE) AS total_sales,
       CAST(count(*) AS BIGINT) AS invoice_count
FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id
WHERE i.is_deleted = false AND i.created_at IS NOT NULL
GROUP BY 1, 2
