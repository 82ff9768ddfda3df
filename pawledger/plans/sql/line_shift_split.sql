WITH billed AS (SELECT invoice_id, invoice_date, max(invoice_amount) AS amount FROM active_lines GROUP BY ALL)
SELECT CASE WHEN hour(invoice_date) BETWEEN 9 AND 20 THEN 'Day' ELSE 'Night' END AS shift,
    count(*) AS invoices, sum(amount) AS revenue
FROM billed WHERE invoice_date IS NOT NULL GROUP BY ALL
