SELECT shift, count(invoice_id) AS invoices, coalesce(sum(invoice_amount), 0) AS revenue
FROM (VALUES ('Day'), ('Night')) AS shifts (shift) LEFT JOIN year_invoices USING (shift)
GROUP BY shift
