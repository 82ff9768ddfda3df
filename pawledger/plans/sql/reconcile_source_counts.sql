WITH per_clinic AS (
    SELECT entity, request_day,
        last(declared_records ORDER BY fetched_at, page_id) FILTER (declared_records IS NOT NULL) AS declared
    FROM page_sections
    WHERE entity IN ('invoice', 'payment') AND request_day IS NOT NULL
        OR entity = 'stock' AND request_day = (SELECT max(request_day) FROM feed_pages WHERE entity = 'stock')
    GROUP BY entity, request_day, clinic_id
), per_day AS (
    SELECT entity, request_day, CAST(coalesce(sum(declared), 0) AS BIGINT) AS source_count
    FROM per_clinic GROUP BY entity, request_day
), held (entity, day, row_count) AS (
    SELECT 'invoice', CAST(invoice_date AS DATE), count(*) FROM invoices GROUP BY 2
    UNION ALL SELECT 'payment', CAST(payment_date AS DATE), count(*) FROM payments GROUP BY 2
    UNION ALL SELECT 'stock', NULL, count(*) FROM stock
), compared AS (
    SELECT entity, request_day, source_count, min(day) AS first_day, max(day) AS last_day,
        CAST(coalesce(sum(row_count) FILTER (day = request_day OR entity = 'stock'), 0) AS BIGINT) AS stored_count
    FROM per_day LEFT JOIN held USING (entity) GROUP BY entity, request_day, source_count
)
SELECT entity, request_day, source_count, stored_count, source_count - stored_count AS difference,
    CASE WHEN first_day IS NULL AND entity <> 'stock' THEN 'EMPTY' WHEN difference = 0 THEN 'MATCHING'
         WHEN difference > 0 THEN 'INCOMPLETE' ELSE 'OVERFLOWN' END AS status
FROM compared WHERE first_day IS NULL OR request_day BETWEEN first_day AND last_day
