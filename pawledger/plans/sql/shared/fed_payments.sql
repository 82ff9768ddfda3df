-- Every fetched version of every payment.
SELECT page_id, record_pos, request_day, seq,
    record ->> '$.PaymentID' AS payment_id,
    try_strptime(regexp_extract(record ->> '$.PaymentDate', '^\s*(\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?)\s*$', 1),
        ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) AS payment_date,
    coalesce(TRY_CAST(regexp_extract(record ->> '$.PaymentAmount',
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 2)), 0) AS payment_amount,
    coalesce(upper(record ->> '$.Returned') = 'TRUE', false) AS returned,
    record ->> '$.Invoice.InvoiceID' AS invoice_id,
    record ->> '$.Client.ClientID' AS client_id,
    record ->> '$.PaymentType.PaymentTypeName' AS payment_type_name
FROM page_records WHERE entity = 'payment'
