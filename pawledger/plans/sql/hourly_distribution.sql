SELECT CAST(hour(invoice_date) AS INTEGER) AS hour, count(*) AS invoices, sum(invoice_amount) AS revenue
FROM year_invoices GROUP BY 1
