WITH snapshot AS (
    SELECT stock_id, clinic_id,
        last(clinic_name ORDER BY seq) AS clinic_name,
        last(stock_name ORDER BY seq) AS stock_name,
        first(plan_category_name ORDER BY seq) AS plan_category_name,
        first(plan_sub_category_name ORDER BY seq) AS plan_sub_category_name,
        last(onhand_qty ORDER BY seq) AS onhand_qty,
        last(threshold_qty ORDER BY seq) AS threshold_qty,
        last(purchase_cost ORDER BY seq) AS purchase_cost
    FROM fed_stock WHERE is_latest AND is_named GROUP BY stock_id, clinic_id
), verdict AS (
    SELECT count(*) > 0 AND count(clinic_id) = count(*) AS accepted FROM snapshot
), in_force AS (
    SELECT * FROM snapshot WHERE (SELECT accepted FROM verdict)
    UNION ALL BY NAME
    SELECT * FROM stock WHERE NOT (SELECT accepted FROM verdict)
)
SELECT stock_id, clinic_id, clinic_name, stock_name, plan_category_name, plan_sub_category_name,
    (SELECT arg_min(category, priority) FROM category_rules
     WHERE regexp_matches(lower(coalesce(plan_category_name, '')), pattern)) AS std_category,
    onhand_qty, threshold_qty, purchase_cost,
    CASE WHEN onhand_qty < 0 THEN 'negative' WHEN onhand_qty = 0 THEN 'out'
         WHEN onhand_qty <= threshold_qty THEN 'low' ELSE 'adequate' END AS stock_status
FROM in_force
