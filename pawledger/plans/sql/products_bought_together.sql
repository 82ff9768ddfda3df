WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM (
        SELECT DISTINCT invoice_id, plan_item_id AS item FROM active_lines
        WHERE invoice_id <> '' AND sales_id <> '' AND plan_item_id <> '' AND quantity > 0
    )
), pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM contents AS a JOIN contents AS b ON a.invoice_id = b.invoice_id AND a.item < b.item
    GROUP BY 1, 2, 4, 5 HAVING together >= 3
)
SELECT *, together / baskets_a AS confidence_a, together / baskets_b AS confidence_b,
    together * (SELECT count(DISTINCT invoice_id) FROM contents) / baskets_a / baskets_b AS lift
FROM pairs
