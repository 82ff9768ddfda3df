WITH valued AS (
    SELECT plan_sub_category_name AS sub_category, count(*) AS skus, sum(onhand_qty) AS onhand,
        coalesce(sum(worth) FILTER (least(onhand_qty, purchase_cost) > 0), 0) AS unrounded
    FROM tagged_stock WHERE sub_category IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY unrounded DESC, sub_category) AS INTEGER) AS "position",
    sub_category, skus, onhand, CAST(unrounded AS DECIMAL(24, 2)) AS stock_value
FROM valued ORDER BY 1 LIMIT 12
