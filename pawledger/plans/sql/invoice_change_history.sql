WITH states AS (
    SELECT invoice_id, invoice_date, invoice_amount, cancelled, coalesce(client_id, '') AS client_id, 0 AS seq,
        CAST(NULL AS TIMESTAMP) AS valid_from
    FROM invoices
    UNION ALL
    SELECT invoice_id, invoice_date, invoice_amount, cancelled, fed_invoices.client_id, seq, fetched_at
    FROM fed_invoices JOIN feed_pages USING (page_id) WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
), changes AS (
    SELECT *, CASE WHEN cancelled THEN 0 ELSE invoice_amount END AS revenue
    FROM (SELECT *, concat_ws('|', invoice_date, invoice_amount, cancelled, client_id) AS state FROM states)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY invoice_id ORDER BY seq)
)
SELECT invoice_id, CAST(row_number() OVER in_turn AS INTEGER) AS version, invoice_date, invoice_amount, cancelled,
    client_id, valid_from, lead(valid_from) OVER in_turn AS valid_to,
    revenue - coalesce(lag(revenue) OVER in_turn, 0) AS revenue_change
FROM changes
WINDOW in_turn AS (PARTITION BY invoice_id ORDER BY seq)
