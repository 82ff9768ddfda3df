-- Every fetched version of every appointment that has an id.
SELECT record ->> '$.AppointmentID' AS appointment_id,
    try_strptime(
        regexp_extract(record ->> '$.AppointmentStartTime', '^\s*(\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?)\s*$', 1),
        ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) AS start_time,
    record ->> '$.AppointmentType.AppointmentTypeName' AS type_name,
    record ->> '$.AppointmentStatus' AS status,
    record ->> '$.Client.ClientID' AS client_id,
    record ->> '$.Patient.PatientID' AS patient_id,
    request_day, seq
FROM page_records WHERE entity = 'appointment' AND appointment_id IS NOT NULL
