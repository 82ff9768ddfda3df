WITH candidates AS (
    SELECT 'kor' AS search_text, * FROM pet_owners WHERE CAST(first_activity AS DATE) BETWEEN '2025-04-01' AND '2026-03-31'
    UNION ALL SELECT '100', * FROM pet_owners
)
SELECT search_text, client_id, first_name, last_name, mobile_phone, first_activity
FROM candidates
WHERE client_id = search_text
    OR contains(lower(concat_ws('|', first_name, last_name, mobile_phone, home_phone, work_phone)), search_text)
