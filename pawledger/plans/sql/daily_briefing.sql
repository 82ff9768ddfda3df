WITH ids (section, record_id) AS (
    SELECT 'appointments', appointment_id FROM fed_appointments WHERE request_day = '2026-06-30'
    UNION SELECT 'reminders', reminder_id FROM current_reminders WHERE due_date = '2026-06-30'
)
SELECT section, CAST(count(record_id) OVER (PARTITION BY section ORDER BY record_id) AS INTEGER) AS "position",
    record_id, count(record_id) OVER (PARTITION BY section) AS total
FROM (VALUES ('appointments'), ('reminders')) AS sections (section) LEFT JOIN ids USING (section)
QUALIFY "position" <= 20
