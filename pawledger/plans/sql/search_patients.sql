WITH candidates AS (
    SELECT 'bel' AS search_text, * FROM patients
    WHERE lower(species) = 'canine' AND CAST(first_seen AS DATE) BETWEEN '2023-01-01' AND '2026-05-31'
    UNION ALL SELECT '310', * FROM patients
)
SELECT DISTINCT search_text, patient_id, client_id, patient_name, species, first_seen
FROM candidates WHERE patient_id = search_text OR contains(lower(patient_name), search_text)
