SELECT CAST(row_number() OVER (ORDER BY stock_id, clinic_id) AS INTEGER) AS "position",
    stock_id, clinic_id, stock_name, plan_category_name, onhand_qty, threshold_qty
FROM stock WHERE contains(lower(plan_category_name), 'prescription 1') ORDER BY 1 LIMIT 200
