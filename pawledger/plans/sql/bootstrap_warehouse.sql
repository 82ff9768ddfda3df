WITH all_rows (table_name, dated, flag) AS (
    SELECT 'invoices', invoice_date, cancelled FROM invoices
    UNION ALL SELECT 'invoice_items', invoice_date, false FROM invoice_items
    UNION ALL SELECT 'invoice_lines', invoice_date, upper(cancelled) = 'TRUE' FROM invoice_lines
    UNION ALL SELECT 'payments', payment_date, returned FROM payments
    UNION ALL SELECT 'appointments', check_out_time, upper(is_no_show) IN ('TRUE', '1', 'YES') FROM appointments
    UNION ALL SELECT 'lab_reports', report_date, false FROM lab_reports
    UNION ALL SELECT 'pet_owners', NULL, false FROM pet_owners
    UNION ALL SELECT 'stock', NULL, false FROM stock
)
SELECT table_name, strftime(dated, '%Y-%m') AS month, count(*) AS row_count, count(*) FILTER (flag) AS flagged
FROM all_rows GROUP BY table_name, month
