SELECT day, count(*) AS invoices, sum(invoice_amount) AS revenue,
    coalesce(sum(invoice_amount) FILTER (shift = 'Day'), 0) AS day_revenue,
    coalesce(sum(invoice_amount) FILTER (shift = 'Night'), 0) AS night_revenue,
    count(*) FILTER (is_new_client) AS new_client_invoices
FROM year_invoices GROUP BY day
