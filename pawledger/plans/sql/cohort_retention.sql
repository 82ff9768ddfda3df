WITH joined AS (
    SELECT *, min(day) OVER (PARTITION BY client_id) AS first_day FROM active_invoices WHERE client_id <> ''
), sized AS (
    SELECT *, strftime(first_day, '%Y-%m') AS cohort, count(DISTINCT client_id) OVER (PARTITION BY cohort) AS cohort_size
    FROM joined
)
SELECT cohort, CAST(date_diff('month', first_day, day) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT client_id) AS active_clients,
    0.1 * CAST(round(1000 * active_clients / cohort_size) AS BIGINT) AS retention_pct, sum(invoice_amount) AS revenue
FROM sized GROUP BY cohort, months_since, cohort_size
