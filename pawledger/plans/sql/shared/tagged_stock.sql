-- Stored stock with its tags and unrounded value.
SELECT *, CAST(onhand_qty AS DECIMAL(20, 4)) * purchase_cost AS worth,
    CASE WHEN onhand_qty < 0 THEN 'negative' WHEN onhand_qty = 0 THEN 'out'
         WHEN onhand_qty <= threshold_qty THEN 'low' ELSE 'adequate' END AS stock_status,
    (SELECT arg_min(category, priority) FROM category_rules
     WHERE regexp_matches(lower(coalesce(plan_category_name, '')), pattern)) AS std_category
FROM stock
