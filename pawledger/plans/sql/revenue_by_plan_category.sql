SELECT plan_category_name, count(*) AS items_sold, sum(total) AS revenue
FROM active_lines WHERE sales_id <> '' GROUP BY ALL
