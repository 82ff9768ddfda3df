WITH timed_reports AS (
    SELECT *, CASE WHEN result_date >= report_date THEN date_sub('second', report_date, result_date) / 3600 END AS hours
    FROM lab_reports
)
SELECT clinic_id, plan_category_name, count(*) AS reports, count(*) FILTER (lower(status) = 'pending') AS pending,
    count(hours) AS timed, avg(hours) AS mean_hours, max(hours) AS longest_hours
FROM timed_reports GROUP BY ALL
