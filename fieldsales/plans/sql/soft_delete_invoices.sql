WITH st AS (
  SELECT invoice_id, bool_or(coalesce(is_deleted, false)) AS was_deleted FROM invoices GROUP BY invoice_id),
f AS (SELECT invoice_id, min(seq) AS first_seq FROM invoice_deletes GROUP BY invoice_id)
SELECT d.seq, st.invoice_id IS NOT NULL AS ok,
       CASE WHEN st.invoice_id IS NULL THEN 'not_found' END AS reject_reason,
       CASE WHEN st.invoice_id IS NOT NULL THEN d.seq = f.first_seq AND NOT st.was_deleted END AS changed
FROM invoice_deletes d LEFT JOIN st ON st.invoice_id = d.invoice_id
LEFT JOIN f ON f.invoice_id = d.invoice_id
