SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
       CAST(count(*) AS BIGINT) AS invoice_count
FROM invoices WHERE is_deleted = false
