WITH sold AS (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0) FROM active_lines
        WHERE clinic_id = stock.clinic_id AND plan_item_id = nullif(stock.plan_item_id, '') AND sales_id <> ''
            AND CAST(invoice_date AS DATE) BETWEEN '2026-01-31' AND '2026-04-30'
    ) AS units_sold
    FROM stock
)
SELECT stock_id, clinic_id, onhand_qty, units_sold,
    CASE WHEN units_sold > 0 THEN 90 * greatest(onhand_qty, 0) / units_sold END AS days_of_cover,
    threshold_qty > greatest(onhand_qty, 0) AS below_threshold
FROM sold
