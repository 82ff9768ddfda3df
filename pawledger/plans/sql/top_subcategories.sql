SELECT CAST(row_number() OVER (ORDER BY sum(item_total) DESC, plan_sub_category_name) AS INTEGER) AS "position",
    plan_sub_category_name AS sub_category, sum(item_total) AS revenue
FROM year_items WHERE plan_sub_category_name <> ''
GROUP BY plan_sub_category_name ORDER BY 1 LIMIT 20
