SELECT CAST(check_out_time AS DATE) AS day, count(DISTINCT client_id) AS unique_customers, count(*) AS total_visits
FROM appointments WHERE lower(appointment_status) = 'check out' AND day BETWEEN '2026-04-11' AND '2026-04-30'
GROUP BY ALL
