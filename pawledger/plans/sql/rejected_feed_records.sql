WITH checked (page_id, "position", entity, reason) AS (
    SELECT page_id, 0, entity, 'unreadable_page'
    FROM page_sections WHERE entity IN ('invoice', 'payment', 'stock') AND NOT readable
    UNION ALL
    SELECT page_id, record_pos, 'invoice',
        CASE WHEN invoice_id IS NULL THEN 'missing_id' WHEN invoice_date IS NULL THEN 'bad_date' END
    FROM fed_invoices
    UNION ALL
    SELECT page_id, record_pos, 'payment', CASE WHEN payment_id IS NULL THEN 'missing_id' END FROM fed_payments
    UNION ALL
    SELECT page_id, record_pos, 'stock', CASE WHEN stock_id IS NULL THEN 'missing_id'
        WHEN stock_name IS NULL THEN 'missing_name' WHEN clinic_id IS NULL THEN 'missing_clinic' END
    FROM fed_stock
)
SELECT * FROM checked WHERE reason IS NOT NULL
