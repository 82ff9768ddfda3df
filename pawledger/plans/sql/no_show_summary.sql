SELECT count(*) AS total, count(*) FILTER (upper(appointment_status) = 'CANCEL') AS cancelled,
    count(*) FILTER (upper(is_no_show) IN ('TRUE', '1', 'YES')) AS no_shows
FROM appointments
