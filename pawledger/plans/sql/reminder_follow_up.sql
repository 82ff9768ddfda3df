WITH followed AS (
    SELECT reminder_id, coalesce(nullif(reminder_type, ''), 'Unspecified') AS reminder_type, patient_id, due_date,
        (SELECT min(CAST(invoice_date AS DATE)) FROM active_lines
         WHERE active_lines.patient_id = nullif(due.patient_id, '')
             AND CAST(invoice_date AS DATE) BETWEEN due_date AND least(due_date + 28, DATE '2026-04-30')) AS visit_day,
        due_date + 28 <= '2026-04-30' AS closed
    FROM recorded_reminders AS due WHERE due_date <= '2026-04-30'
)
SELECT * EXCLUDE (closed),
    CASE WHEN visit_day IS NOT NULL THEN 'visited' WHEN closed THEN 'missed' ELSE 'open' END AS outcome,
    count(*) FILTER (closed) OVER same_type AS type_closed,
    avg(CAST(visit_day IS NOT NULL AS INTEGER)) FILTER (closed) OVER same_type AS type_visit_rate
FROM followed
WINDOW same_type AS (PARTITION BY reminder_type)
