WITH statuses AS (
    SELECT stock_status, count(stock_id) AS skus, (SELECT count(*) FROM stock) AS total_skus
    FROM (VALUES ('negative'), ('out'), ('low'), ('adequate')) AS names (stock_status)
    LEFT JOIN tagged_stock USING (stock_status) GROUP BY stock_status
)
SELECT stock_status, skus, 0.1 * CAST(coalesce(round(1000 * skus / nullif(total_skus, 0)), 0) AS BIGINT) AS share_pct,
    total_skus,
    (SELECT round(coalesce(sum(worth), 0), 2) FROM tagged_stock WHERE least(onhand_qty, purchase_cost) > 0) AS total_valuation
FROM statuses
