-- The id of every record in each day's current extracts.
SELECT entity, day,
    CASE entity WHEN 'invoice' THEN record ->> '$.InvoiceDetails.InvoiceId' ELSE record ->> '$.PaymentID' END AS record_id
FROM page_records JOIN feed_pages USING (page_id, entity) JOIN current_extracts USING (entity, extract_id)
