SELECT CAST(row_number() OVER (ORDER BY sum(invoice_amount) DESC, client_id NULLS FIRST) AS INTEGER) AS "position",
    client_id, count(*) AS invoices, sum(invoice_amount) AS spend, count(*) FILTER (is_new_client) AS new_client_invoices
FROM year_invoices GROUP BY client_id ORDER BY 1 LIMIT 15
