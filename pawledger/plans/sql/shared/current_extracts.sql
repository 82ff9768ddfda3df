-- For each requested day, the extract of each clinic's last invoice or payment page.
SELECT DISTINCT entity, request_day AS day, last(extract_id ORDER BY fetched_at, page_id) AS extract_id
FROM feed_pages WHERE entity IN ('invoice', 'payment') AND request_day IS NOT NULL
GROUP BY entity, request_day, clinic_id
