WITH r AS (
  SELECT q.*,
    CASE WHEN q.product = '(unlisted product)' AND q.custom_product IS NOT NULL AND q.custom_product <> ''
         THEN q.custom_product ELSE q.product END AS resolved
  FROM invoice_requests q),
v AS (
  SELECT r.*,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
         WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price'
         WHEN resolved IS NULL OR resolved = '' THEN 'missing_product'
         WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM shops) THEN 'unknown_client'
    END AS reject_reason
  FROM r),
k AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM v WHERE reject_reason IS NULL)
SELECT v.seq, v.reject_reason IS NULL AS ok, v.reject_reason,
       CAST((SELECT coalesce(max(invoice_id), 0) FROM invoices) + k.k AS BIGINT) AS invoice_id,
       CASE WHEN v.reject_reason IS NULL THEN v.quantity * v.unit_price END AS amount
FROM v LEFT JOIN k ON k.seq = v.seq
