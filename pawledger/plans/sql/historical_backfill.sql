WITH chunks AS (
    SELECT CAST(start AS DATE) AS chunk_start, least(CAST(start AS DATE) + 6, DATE '2026-06-30') AS chunk_end
    FROM generate_series(DATE '2025-11-01', DATE '2026-06-30', INTERVAL 7 DAY) AS starts (start)
), merged AS (
    SELECT table_name, last(day ORDER BY day_rank) AS day, last(amount ORDER BY seq) AS amount
    FROM fact_versions WHERE request_day BETWEEN '2025-11-01' AND '2026-06-30'
    GROUP BY table_name, row_key
)
SELECT chunk_start, chunk_end, 'success' AS status,
    (SELECT count(*) FROM page_records
     WHERE entity IN ('invoice', 'payment') AND request_day BETWEEN chunk_start AND chunk_end) AS records_fetched,
    count(*) FILTER (table_name = 'invoices') AS invoices,
    count(*) FILTER (table_name = 'invoice_items') AS items,
    count(*) FILTER (table_name = 'payments') AS payments,
    coalesce(sum(amount) FILTER (table_name = 'invoices'), 0) AS invoiced
FROM chunks LEFT JOIN merged ON day BETWEEN chunk_start AND chunk_end
GROUP BY chunk_start, chunk_end
