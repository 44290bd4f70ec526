WITH b AS (
  SELECT invoice_id, product_name, amount / quantity AS unit_price
  FROM invoices
  WHERE is_deleted = false AND quantity > 0 AND product_name IS NOT NULL AND product_name <> ''),
m AS (SELECT product_name, median(unit_price) AS median_price FROM b GROUP BY product_name)
SELECT b.invoice_id, b.product_name, b.unit_price, m.median_price
FROM b JOIN m ON m.product_name = b.product_name
WHERE b.unit_price < m.median_price * 0.5 OR b.unit_price > m.median_price * 2.0
