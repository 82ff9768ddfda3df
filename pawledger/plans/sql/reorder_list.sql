SELECT stock_id, clinic_id, stock_name, plan_category_name, onhand_qty, threshold_qty, reorder_qty,
    threshold_qty - onhand_qty AS shortfall
FROM stock WHERE least(threshold_qty, shortfall) > 0
