SELECT * EXCLUDE (request_day, seq) FROM fed_appointments WHERE request_day = '2026-06-30'
QUALIFY seq = max(seq) OVER (PARTITION BY appointment_id) AND lower(type_name) = 'consultation'
