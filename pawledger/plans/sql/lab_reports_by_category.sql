SELECT plan_category_name, count(*) AS reports FROM lab_reports GROUP BY ALL
