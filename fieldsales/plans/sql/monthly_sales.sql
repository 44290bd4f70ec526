SELECT strftime(i.created_at, '%Y-%m') AS month, CAST(sum(i.amount) AS DOUBLE) AS total_sales
FROM invoices i JOIN shops s ON i.client_id = s.client_id
JOIN accounts a ON s.rep_id = a.user_id
WHERE i.is_deleted = false AND i.created_at IS NOT NULL
GROUP BY 1
