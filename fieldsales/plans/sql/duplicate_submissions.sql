WITH l AS (SELECT * FROM invoices WHERE is_deleted = false AND created_at IS NOT NULL),
m AS (
  SELECT b.invoice_id, a.invoice_id AS a_id, a.created_at AS a_t,
         date_diff('microsecond', a.created_at, b.created_at) AS gap,
         row_number() OVER (PARTITION BY b.invoice_id ORDER BY a.created_at DESC, a.invoice_id DESC) AS rn
  FROM l b JOIN l a
    ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.quantity IS NOT DISTINCT FROM b.quantity
   AND a.amount IS NOT DISTINCT FROM b.amount AND a.product_name IS NOT DISTINCT FROM b.product_name
   AND a.notes IS NOT DISTINCT FROM b.notes
   AND a.created_at >= b.created_at - INTERVAL 60 SECOND AND a.created_at <= b.created_at
   AND (a.created_at < b.created_at OR (a.created_at = b.created_at AND a.invoice_id < b.invoice_id)))
SELECT invoice_id, a_id AS duplicate_of, CAST(gap AS BIGINT) AS gap_micros FROM m WHERE rn = 1
