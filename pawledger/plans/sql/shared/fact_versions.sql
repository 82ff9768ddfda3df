-- The versions of all three fact tables in one shape. The highest day_rank decides a row's day.
SELECT 'invoices' AS table_name, [invoice_id] AS row_key, request_day, seq, seq AS day_rank,
    CAST(invoice_date AS DATE) AS day, invoice_amount AS amount, cancelled AS flagged
FROM invoice_versions
UNION ALL
SELECT 'invoice_items', [invoice_id, sales_id, patient_id], request_day, seq, -seq,
    CAST(invoice_date AS DATE), item_total, std_category = 'Prescription'
FROM item_versions
UNION ALL
SELECT 'payments', [payment_id], request_day, seq, seq, CAST(payment_date AS DATE), payment_amount, returned
FROM payment_versions
