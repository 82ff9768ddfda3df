-- Every fetched version of every invoice.
WITH records AS (
    SELECT *, trim(record ->> '$.InvoiceDetails.InvoiceDate', E' \t\r\n') AS dated
    FROM page_records WHERE entity = 'invoice'
)
SELECT page_id, record_pos, request_day, seq,
    record ->> '$.InvoiceDetails.InvoiceId' AS invoice_id,
    try_strptime(regexp_extract(dated, '^\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?$'),
        ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) AS invoice_date,
    coalesce(TRY_CAST(regexp_extract(record ->> '$.InvoiceDetails.InvoiceAmount',
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DECIMAL(14, 2)), 0) AS invoice_amount,
    coalesce(upper(record ->> '$.InvoiceDetails.Cancelled') = 'TRUE', false) AS cancelled,
    coalesce(record ->> '$.Client.ClientID', '') AS client_id,
    CASE WHEN NOT contains(dated, ' ') OR hour(invoice_date) BETWEEN 9 AND 20 THEN 'Day' ELSE 'Night' END AS shift,
    record ->> '$.InvoiceDetails.InvoiceType' AS invoice_type,
    json_extract(record, '$.Patients.Patient') AS patients
FROM records
