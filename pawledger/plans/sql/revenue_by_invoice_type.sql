WITH billed AS (SELECT invoice_id, invoice_type, max(invoice_amount) AS amount FROM active_lines GROUP BY ALL)
SELECT invoice_type, sum(amount) AS revenue FROM billed GROUP BY ALL
