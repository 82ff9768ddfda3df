WITH billed AS (SELECT invoice_id, invoice_date, max(invoice_amount) AS amount FROM active_lines GROUP BY ALL)
SELECT strftime(invoice_date, '%Y-%m') AS month, sum(amount) AS revenue FROM billed GROUP BY ALL
