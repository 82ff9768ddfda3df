WITH landed AS (
    SELECT request_day, count(*) AS pages FROM feed_pages
    WHERE entity = 'stock' AND request_day IS NOT NULL GROUP BY request_day
)
SELECT request_day, pages, count(seq) AS fetched,
    count(*) FILTER (NOT is_named) AS skipped,
    count(*) FILTER (is_named AND clinic_id IS NULL) AS without_clinic,
    count(DISTINCT [stock_id, clinic_id]) FILTER (is_named AND clinic_id IS NOT NULL) AS distinct_keys,
    fetched - skipped - without_clinic - distinct_keys AS repeats,
    without_clinic = 0 AND distinct_keys > 0 AS accepted
FROM landed LEFT JOIN fed_stock USING (request_day) GROUP BY request_day, pages
