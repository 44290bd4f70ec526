SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_qty
FROM invoices WHERE is_deleted = false
GROUP BY product_name
