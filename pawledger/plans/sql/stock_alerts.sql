SELECT stock_status,
    CAST(row_number() OVER (PARTITION BY stock_status ORDER BY
        CASE stock_status WHEN 'low' THEN (onhand_qty * 10000) / (threshold_qty * 10000) ELSE onhand_qty END,
        stock_id, clinic_id) AS INTEGER) AS "position",
    stock_id, clinic_id, stock_name, plan_category_name, onhand_qty, threshold_qty
FROM tagged_stock WHERE stock_status <> 'adequate' QUALIFY "position" <= 15
