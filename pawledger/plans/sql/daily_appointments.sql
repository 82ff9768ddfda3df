SELECT CAST(check_out_time AS DATE) AS day, count(*) AS appointments FROM appointments GROUP BY ALL
