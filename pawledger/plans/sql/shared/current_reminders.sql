-- The last version of every reminder.
SELECT record ->> '$.ReminderID' AS reminder_id,
    CAST(try_strptime(regexp_extract(record ->> '$.DueDate', '^\s*(\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?)\s*$', 1),
        ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) AS DATE) AS due_date,
    record ->> '$.ReminderType' AS reminder_type,
    record ->> '$.Client.ClientID' AS client_id,
    record ->> '$.Patient.PatientID' AS patient_id,
    page_id
FROM page_records WHERE entity = 'reminder' AND reminder_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY reminder_id)
