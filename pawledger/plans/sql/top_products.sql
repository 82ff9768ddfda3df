SELECT CAST(row_number() OVER (ORDER BY sum(total) DESC NULLS LAST, plan_item_name NULLS FIRST) AS INTEGER) AS "position",
    plan_item_name, sum(quantity) AS units, sum(total) AS revenue
FROM active_lines WHERE sales_id <> '' GROUP BY plan_item_name ORDER BY 1 LIMIT 20
