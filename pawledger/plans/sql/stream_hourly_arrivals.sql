SELECT clinic_id, date_trunc('hour', check_in_time) AS hour_start, count(*) AS arrivals,
    min(check_in_time) AS first_arrival, max(check_in_time) AS last_arrival
FROM appointments WHERE check_in_time IS NOT NULL GROUP BY clinic_id, hour_start
