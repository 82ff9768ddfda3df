WITH asked AS (
    SELECT *, json_extract(TRY_CAST(body AS JSON), '$.StaffRotas') AS rotas FROM feed_pages
    WHERE entity IN ('staffavailability', 'appointment') AND clinic_id <> '' AND request_day IS NOT NULL
), answers AS (
    SELECT clinic_id, request_day, page_id, len(list_distinct(list_filter(
        json_extract_string(rotas, '$.StaffAvailability[*].StaffID') || [rotas ->> '$.StaffAvailability.StaffID'],
        lambda id: id NOT IN ('', '{}')
    ))) AS staff
    FROM asked WHERE entity = 'staffavailability' AND json_type(rotas) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY clinic_id, request_day ORDER BY fetched_at DESC, page_id DESC) = 1
), booked AS (
    SELECT clinic_id, asked.request_day, upper(record ->> '$.AppointmentStatus') IS DISTINCT FROM 'CANCEL' AS stands
    FROM page_records JOIN asked USING (page_id, entity)
    WHERE entity = 'appointment' AND (record ->> '$.AppointmentID') IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY record ->> '$.AppointmentID')
)
SELECT clinic_id, request_day, page_id, staff, count(*) FILTER (stands) AS bookings,
    bookings / nullif(staff, 0) AS bookings_per_staff
FROM (SELECT DISTINCT clinic_id, request_day FROM asked)
    LEFT JOIN answers USING (clinic_id, request_day) LEFT JOIN booked USING (clinic_id, request_day)
GROUP BY 1, 2, 3, 4
