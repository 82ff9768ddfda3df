WITH products AS (
    SELECT request_day AS to_day, stock_id, clinic_id, last(plan_item_id ORDER BY seq) AS plan_item_id
    FROM fed_stock WHERE is_named GROUP BY request_day, stock_id, clinic_id
), used AS (
    SELECT clinic_id, plan_item_id, from_day, to_day, sum(-qty_change) AS qty_used, max(purchase_cost) AS unit_cost
    FROM stock_movements JOIN products USING (to_day, stock_id, clinic_id)
    WHERE qty_before IS NOT NULL AND qty_after IS NOT NULL AND plan_item_id IS NOT NULL
    GROUP BY clinic_id, plan_item_id, from_day, to_day
), sold AS (
    SELECT clinic_id, plan_item_id, CAST(invoice_date AS DATE) AS day, quantity
    FROM winning_invoices JOIN fed_items USING (page_id, record_pos, invoice_date) WHERE NOT cancelled
)
SELECT used.clinic_id, used.plan_item_id, from_day, to_day, qty_used, coalesce(sum(quantity), 0) AS qty_billed,
    CAST(greatest(qty_used - qty_billed, 0) AS DECIMAL(24, 4)) AS shrinkage, unit_cost,
    round(shrinkage * greatest(unit_cost, 0), 2) AS shrinkage_value
FROM used LEFT JOIN sold
    ON sold.clinic_id = used.clinic_id AND sold.plan_item_id = used.plan_item_id AND day >= from_day AND day < to_day
GROUP BY used.clinic_id, used.plan_item_id, from_day, to_day, qty_used, unit_cost
