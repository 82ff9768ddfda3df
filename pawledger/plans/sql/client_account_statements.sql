WITH entries (client_id, entry_type, entry_id, entry_time, amount) AS (
    SELECT client_id, 'invoice', invoice_id, invoice_date, invoice_amount FROM invoices WHERE NOT cancelled
    UNION ALL
    SELECT client_id, 'payment', payment_id, payment_date, -payment_amount FROM payments WHERE NOT returned
)
SELECT client_id, CAST(row_number() OVER so_far AS INTEGER) AS position, entry_type, entry_id, entry_time, amount,
    sum(amount) OVER so_far AS balance, summary_page_id
FROM entries LEFT JOIN (
    SELECT client_id, last(page_id ORDER BY fetched_at, page_id) AS summary_page_id FROM feed_pages
    WHERE entity = 'clientaccsummary' AND len(json_keys(TRY_CAST(body AS JSON), '$.ClientAccountSummary')) > 0
    GROUP BY client_id
) USING (client_id)
WHERE client_id <> ''
WINDOW so_far AS (PARTITION BY client_id ORDER BY entry_time NULLS LAST, entry_type, entry_id)
