WITH resume AS (
    SELECT coalesce(CAST(max(invoice_date) AS DATE), DATE '2026-05-31') AS first_day FROM invoices
), merged AS (
    SELECT table_name, last(day ORDER BY day_rank) AS day, last(amount ORDER BY seq) AS amount
    FROM fact_versions WHERE seq = 0 OR request_day BETWEEN (SELECT first_day FROM resume) AND '2026-06-30'
    GROUP BY table_name, row_key
    UNION ALL
    SELECT 'stock', NULL, onhand_qty FROM refresh_stock_snapshot
), sizes (table_name, rows_before) AS (
    SELECT 'invoices', count(*) FROM invoices
    UNION ALL SELECT 'invoice_items', count(*) FROM invoice_items
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'stock', count(*) FROM stock
)
SELECT table_name, (SELECT first_day FROM resume) AS "checkpoint",
    (SELECT coalesce(max(day), DATE '2026-05-31') FROM merged WHERE table_name = 'invoices') AS next_checkpoint,
    rows_before, count(amount) AS rows_after, coalesce(sum(amount), 0) AS total_after
FROM sizes LEFT JOIN merged USING (table_name) GROUP BY table_name, rows_before
