WITH levels AS (
    SELECT stock_id, CASE WHEN threshold_qty > 0 THEN greatest(threshold_qty - onhand_qty, 0) ELSE 0 END AS lacking,
        greatest(least(onhand_qty, onhand_qty - threshold_qty), 0) AS surplus
    FROM stock
)
SELECT stock_id, count(*) FILTER (lacking > 0) AS clinics_short, sum(lacking) AS shortfall, sum(surplus) AS spare,
    least(shortfall, spare) AS to_transfer, greatest(shortfall - spare, 0) AS to_buy
FROM levels GROUP BY stock_id HAVING shortfall > 0
