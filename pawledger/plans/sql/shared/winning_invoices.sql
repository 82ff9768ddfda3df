-- The last usable record of every fed invoice, with its page's clinic.
SELECT fed_invoices.*, clinic_id FROM fed_invoices JOIN feed_pages USING (page_id)
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY invoice_id)
