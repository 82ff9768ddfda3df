WITH billed AS (
    SELECT client_first_name, client_last_name, mobile_phone, invoice_id, max(invoice_amount) AS amount
    FROM active_lines GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, client_first_name NULLS FIRST,
        client_last_name NULLS FIRST, mobile_phone NULLS FIRST) AS INTEGER) AS "position",
    client_first_name, client_last_name, mobile_phone, count(invoice_id) AS invoices, sum(amount) AS spend
FROM billed GROUP BY client_first_name, client_last_name, mobile_phone ORDER BY 1 LIMIT 10
