SELECT CAST(row_number() OVER (ORDER BY sum(invoice_amount) DESC, client_id) AS INTEGER) AS "position",
    client_id, city, count(*) AS invoices, sum(invoice_amount) AS spend, count(*) OVER () AS total_rows
FROM invoices JOIN pet_owners USING (client_id)
WHERE NOT cancelled AND invoice_amount >= 1000
GROUP BY client_id, city ORDER BY 1 LIMIT 500
