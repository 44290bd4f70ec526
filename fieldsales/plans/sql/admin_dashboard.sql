WITH j AS (
  SELECT a.username, i.created_at, coalesce(i.product_name, '') AS product, i.amount, i.quantity
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false),
by_rep AS (SELECT 'by_rep' AS figure, username AS label, CAST(sum(amount) AS DOUBLE) AS value FROM j GROUP BY username),
by_month AS (SELECT 'by_month' AS figure, strftime(created_at, '%Y-%m') AS label, CAST(sum(amount) AS DOUBLE) AS value
             FROM j WHERE created_at IS NOT NULL GROUP BY 2),
prod AS (SELECT 'top_products' AS figure, product AS label, CAST(sum(quantity) AS DOUBLE) AS value FROM j GROUP BY product)
SELECT figure, label, value,
       CAST(row_number() OVER (ORDER BY value DESC, label COLLATE "C" ASC) AS INTEGER) AS position FROM by_rep
UNION ALL
SELECT figure, label, value,
       CAST(row_number() OVER (ORDER BY label COLLATE "C" ASC) AS INTEGER) AS position FROM by_month
UNION ALL
SELECT * FROM (
  SELECT figure, label, value,
         CAST(row_number() OVER (ORDER BY value DESC, label COLLATE "C" ASC) AS INTEGER) AS position FROM prod)
WHERE position <= 10
