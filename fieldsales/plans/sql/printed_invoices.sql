WITH f AS (
  SELECT i.*, s.name, a.username, a.user_id
  FROM invoices i JOIN shops s ON i.client_id = s.client_id JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false)
SELECT invoice_id, username || ' (ID: ' || user_id || ')' AS rep_label,
       'فاتورة رقم ' || invoice_id || ' - العميل: ' || name || ' - التاريخ: '
         || coalesce(strftime(created_at, '%Y-%m-%d'), '') AS title,
       coalesce(nullif(product_name, ''), 'غير محدد') AS product_text, quantity,
       format('{:,.2f}', amount) || ' ج.م' AS amount_text,
       coalesce(nullif(notes, ''), 'لا توجد') AS notes_text
FROM f
