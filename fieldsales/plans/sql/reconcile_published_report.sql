WITH p AS (
  SELECT sheet_name, invoice_id, count(*) AS lines FROM report_sheet
  WHERE invoice_id IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT r.sheet_name, r.invoice_id,
         bool_or(i.invoice_id IS NOT NULL) AS found,
         bool_or(coalesce(i.is_deleted, false)) AS deleted,
         bool_or(i.invoice_id IS NOT NULL AND (r.quantity IS DISTINCT FROM i.quantity
                                              OR r.amount IS DISTINCT FROM i.amount)) AS changed
  FROM report_sheet r LEFT JOIN invoices i ON i.invoice_id = r.invoice_id
  WHERE r.invoice_id IS NOT NULL GROUP BY 1, 2)
SELECT p.sheet_name, p.invoice_id,
       CASE WHEN NOT f.found THEN 'missing' WHEN f.deleted THEN 'deleted'
            WHEN f.changed THEN 'changed' ELSE 'ok' END AS status,
       CAST(p.lines AS BIGINT) AS lines
FROM p JOIN f ON f.sheet_name = p.sheet_name AND f.invoice_id = p.invoice_id
