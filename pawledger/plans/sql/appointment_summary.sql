WITH booked AS (
    SELECT coalesce(type_name, 'Unspecified') AS type_name, lower(status) IN ('completed', 'check out') AS is_completed
    FROM fed_appointments WHERE request_day BETWEEN '2026-06-03' AND '2026-06-30'
    QUALIFY seq = max(seq) OVER (PARTITION BY appointment_id)
)
SELECT 'type' AS scope, type_name, count(*) AS appointments, count(*) FILTER (is_completed) AS completed
FROM booked GROUP BY type_name
UNION ALL
SELECT 'total', '', count(*), count(*) FILTER (is_completed) FROM booked
