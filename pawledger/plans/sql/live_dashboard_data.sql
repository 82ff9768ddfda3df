WITH last_invoices AS (
    SELECT * FROM invoice_versions WHERE seq = 0 OR request_day BETWEEN '2026-04-01' AND '2026-06-30'
    QUALIFY seq = max(seq) OVER (PARTITION BY invoice_id)
), merged AS (
    SELECT table_name, last(amount ORDER BY seq) AS amount, last(flagged ORDER BY seq) AS is_flagged
    FROM fact_versions WHERE seq = 0 OR request_day BETWEEN '2026-04-01' AND '2026-06-30'
    GROUP BY table_name, row_key
    HAVING last(day ORDER BY day_rank) BETWEEN '2026-04-01' AND '2026-06-30'
), booked AS (
    SELECT * FROM fed_appointments WHERE request_day BETWEEN '2026-04-01' AND '2026-06-30'
    QUALIFY seq = max(seq) OVER (PARTITION BY appointment_id)
)
SELECT count(*) AS invoices,
    coalesce(sum(invoice_amount), 0) AS revenue,
    coalesce(sum(invoice_amount) FILTER (shift = 'Day'), 0) AS day_revenue,
    coalesce(sum(invoice_amount) FILTER (shift = 'Night'), 0) AS night_revenue,
    count(*) FILTER (is_new_client) AS new_client_invoices,
    (SELECT coalesce(sum(amount), 0) FROM merged WHERE table_name = 'payments' AND NOT is_flagged) AS collected,
    (SELECT coalesce(sum(amount), 0) FROM merged WHERE table_name = 'invoice_items' AND is_flagged) AS pharmacy_revenue,
    (SELECT coalesce(sum(amount), 0) FROM merged WHERE table_name = 'invoice_items' AND NOT is_flagged) AS service_revenue,
    (SELECT max(total_valuation) FROM stock_summary) AS stock_valuation,
    (SELECT count(*) FROM booked) AS appointments,
    (SELECT count(*) FROM booked WHERE lower(status) IN ('completed', 'check out')) AS completed
FROM last_invoices WHERE NOT cancelled AND CAST(invoice_date AS DATE) BETWEEN '2026-04-01' AND '2026-06-30'
