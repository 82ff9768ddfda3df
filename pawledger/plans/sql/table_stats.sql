WITH profiles AS (
    SELECT 'invoice_lines' AS table_name, count(*) AS row_count, min(invoice_date) AS earliest,
        max(invoice_date) AS latest, count(DISTINCT invoice_id) AS distinct_invoices,
        count(*) FILTER (upper(cancelled) = 'FALSE') AS active_rows,
        count(*) FILTER (upper(cancelled) = 'TRUE') AS cancelled_rows
    FROM invoice_lines
    UNION ALL BY NAME
    SELECT 'pet_owners' AS table_name, count(*) AS row_count, min(first_activity) AS earliest,
        max(last_activity) AS latest
    FROM pet_owners
    UNION ALL BY NAME
    SELECT 'appointments' AS table_name, count(*) AS row_count, min(check_out_time) AS earliest,
        max(check_out_time) AS latest, count(DISTINCT appointment_status) AS distinct_statuses
    FROM appointments
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, min(payment_date) AS earliest,
        max(payment_date) AS latest, sum(payment_amount) AS amount
    FROM payments
    UNION ALL BY NAME
    SELECT 'stock' AS table_name, count(*) AS row_count, count(DISTINCT plan_category_name) AS distinct_categories,
        count(*) FILTER (threshold_qty > 0 AND onhand_qty < threshold_qty) AS below_threshold,
        round(sum(worth), 2) AS amount
    FROM tagged_stock
    UNION ALL BY NAME
    SELECT 'lab_reports' AS table_name, count(*) AS row_count, min(report_date) AS earliest, max(report_date) AS latest,
        count(DISTINCT client_id) AS distinct_clients, count(DISTINCT plan_category_name) AS distinct_categories
    FROM lab_reports
)
SELECT table_name, row_count, earliest, latest, distinct_invoices, active_rows, cancelled_rows, distinct_statuses,
    distinct_clients, distinct_categories, below_threshold, amount
FROM profiles
