WITH snapshots AS (
    SELECT request_day, lag(request_day) OVER in_turn AS day_before, lead(request_day) OVER in_turn AS day_after
    FROM validate_stock_snapshots WHERE accepted
    WINDOW in_turn AS (ORDER BY request_day)
), levels AS (
    SELECT * FROM fed_stock JOIN snapshots USING (request_day) WHERE is_named
    QUALIFY seq = max(seq) OVER (PARTITION BY request_day, stock_id, clinic_id)
)
SELECT clinic_id, stock_id, from_day, to_day, coalesce(b.stock_name, a.stock_name) AS stock_name,
    a.onhand_qty AS qty_before, b.onhand_qty AS qty_after,
    CAST(coalesce(qty_after, 0) - coalesce(qty_before, 0) AS DECIMAL(24, 4)) AS qty_change,
    CASE WHEN qty_before IS NULL THEN 'added' WHEN qty_after IS NULL THEN 'removed'
         WHEN qty_change > 0 THEN 'gained' WHEN qty_change < 0 THEN 'used' ELSE 'unchanged' END AS movement,
    coalesce(b.purchase_cost, a.purchase_cost) AS purchase_cost,
    round(qty_change * coalesce(b.purchase_cost, a.purchase_cost), 2) AS value_change
FROM (SELECT *, request_day AS from_day, day_after AS to_day FROM levels WHERE day_after IS NOT NULL) AS a
    FULL JOIN (SELECT *, day_before AS from_day, request_day AS to_day FROM levels WHERE day_before IS NOT NULL) AS b
    USING (clinic_id, stock_id, from_day, to_day)
