WITH records AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY stock_id, clinic_id) AS is_last
    FROM fed_stock WHERE is_latest AND is_named AND clinic_id IS NOT NULL
)
SELECT stock_id, count(*) AS fetched, count(DISTINCT clinic_id) AS "stored", count(DISTINCT clinic_id) - 1 AS recovered,
    last(onhand_qty ORDER BY seq) AS onhand_old_key, sum(onhand_qty) FILTER (is_last) AS onhand_new_key
FROM records GROUP BY stock_id
