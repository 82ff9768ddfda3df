SELECT plan_category_name, count(*) AS skus, round(sum(worth), 2) AS inventory_value
FROM tagged_stock WHERE purchase_cost > 0 GROUP BY ALL
