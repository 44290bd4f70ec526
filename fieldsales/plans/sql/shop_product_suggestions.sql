WITH bought AS (
  SELECT DISTINCT i.client_id, trim(regexp_replace(lower(i.product_name), '\s+', ' ', 'g')) AS product
  FROM invoices i SEMI JOIN shops s ON i.client_id = s.client_id
  WHERE i.is_deleted = false),
b AS (SELECT * FROM bought WHERE product <> '' AND product <> '(unlisted product)'),
n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
rules AS (
  SELECT q.product AS q, p.product AS p, count(*) / any_value(n.n) AS confidence
  FROM b q JOIN b p ON q.client_id = p.client_id AND q.product <> p.product JOIN n ON n.product = q.product
  GROUP BY 1, 2 HAVING count(*) >= 5),
scored AS (
  SELECT b.client_id, r.p AS product, max(r.confidence) AS score
  FROM b JOIN rules r ON b.product = r.q
  WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.client_id = b.client_id AND o.product = r.p)
  GROUP BY 1, 2),
ranked AS (
  SELECT client_id, CAST(row_number() OVER (PARTITION BY client_id ORDER BY score DESC, product) AS INTEGER)
           AS position, product, score
  FROM scored)
SELECT * FROM ranked WHERE position <= 3
