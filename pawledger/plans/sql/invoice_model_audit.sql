WITH findings (invoice_id, finding) AS (
    SELECT invoice_id, 'missing_lines' FROM invoices ANTI JOIN invoice_lines USING (invoice_id)
    UNION
    SELECT invoice_id, 'amount_differs' FROM invoices JOIN invoice_lines AS line USING (invoice_id)
    GROUP BY invoice_id HAVING max(line.invoice_amount) <> max(invoices.invoice_amount)
    UNION
    SELECT invoice_id, 'flag_differs' FROM invoices JOIN invoice_lines AS line USING (invoice_id)
    WHERE lower(line.cancelled) = CAST(NOT invoices.cancelled AS VARCHAR)
    UNION
    SELECT invoice_id, 'items_differ' FROM invoices JOIN invoice_items USING (invoice_id)
    GROUP BY invoice_id HAVING abs(sum(item_total) - max(invoice_amount)) > 0.50
    UNION
    SELECT invoice_id, 'item_date_differs' FROM invoices JOIN invoice_items AS item USING (invoice_id)
    WHERE item.invoice_date <> invoices.invoice_date
    UNION
    SELECT invoice_id, 'repeated_line' FROM invoices JOIN invoice_lines USING (invoice_id)
    WHERE sales_id <> '' GROUP BY invoice_id, sales_id HAVING count(*) > 1
    UNION
    SELECT invoice_id, 'missing_header'
    FROM (SELECT invoice_id FROM invoice_items UNION SELECT invoice_id FROM invoice_lines)
    ANTI JOIN invoices USING (invoice_id) WHERE invoice_id IS NOT NULL
)
SELECT invoice_id, finding, invoice_amount AS header_amount FROM findings LEFT JOIN invoices USING (invoice_id)
