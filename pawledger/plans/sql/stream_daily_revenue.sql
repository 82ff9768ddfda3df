WITH latest AS (
    SELECT * FROM fed_invoices WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY invoice_id)
)
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS invoices, sum(invoice_amount) AS revenue,
    coalesce(sum(invoice_amount) FILTER (shift = 'Day'), 0) AS day_revenue,
    coalesce(sum(invoice_amount) FILTER (shift = 'Night'), 0) AS night_revenue
FROM latest WHERE NOT cancelled GROUP BY day
