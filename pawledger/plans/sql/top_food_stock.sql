SELECT CAST(row_number() OVER (ORDER BY worth DESC, stock_id, clinic_id) AS INTEGER) AS "position",
    stock_id, clinic_id, stock_name, plan_category_name, onhand_qty, threshold_qty,
    CAST(worth AS DECIMAL(24, 2)) AS stock_value
FROM tagged_stock WHERE std_category = 'Food' ORDER BY 1 LIMIT 20
