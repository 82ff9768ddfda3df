WITH stay_days AS (
    SELECT *, unnest(range(CAST(CAST(check_in_time AS DATE) AS TIMESTAMP), check_out_time, INTERVAL 1 DAY)) AS midnight
    FROM appointments WHERE upper(appointment_status) = 'CHECK OUT' AND check_out_time > check_in_time
), parts AS (
    SELECT appointment_id, clinic_id, CAST(midnight AS DATE) AS day, check_in_time < midnight AS carried,
        greatest(check_in_time, midnight) AS begins, least(check_out_time, midnight + INTERVAL 1 DAY) AS ends
    FROM stay_days
), arrivals AS (
    SELECT own.*, count(*) AS present
    FROM parts AS own JOIN parts AS other ON own.clinic_id IS NOT DISTINCT FROM other.clinic_id
        AND own.day = other.day AND other.begins <= own.begins AND own.begins < other.ends
    GROUP BY ALL
)
SELECT clinic_id, day, count(*) AS stays, count(*) FILTER (carried) AS carried_over,
    sum(epoch_us(ends) - epoch_us(begins)) / 1e6 / 3600 AS patient_hours,
    max(present) AS peak, first(begins ORDER BY present DESC, begins) AS peak_at
FROM arrivals GROUP BY clinic_id, day
