SELECT appointment_type_name, count(*) AS appointments FROM appointments GROUP BY ALL
