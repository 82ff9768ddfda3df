WITH visits AS (
    SELECT client_id, invoice_date, min(invoice_date) OVER (PARTITION BY client_id) AS first_visit,
        unnest(['day', 'month']) AS grain
    FROM active_lines WHERE client_id <> '' AND invoice_date IS NOT NULL
)
SELECT grain, CAST(date_trunc(grain, invoice_date) AS DATE) AS period_start,
    count(DISTINCT client_id) FILTER (first_visit >= date_trunc(grain, invoice_date)) AS new_clients,
    count(DISTINCT client_id) FILTER (first_visit < date_trunc(grain, invoice_date)) AS returning_clients
FROM visits GROUP BY grain, period_start
