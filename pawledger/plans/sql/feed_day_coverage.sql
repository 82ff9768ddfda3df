WITH nameless AS (
    SELECT entity, day, count(*) AS records FROM listed_ids WHERE record_id IS NULL GROUP BY entity, day
)
SELECT entity, day, count(*) AS extracts, count(*) FILTER (status <> 'complete') AS faulty_extracts,
    coalesce(max(records), 0) AS unidentified, faulty_extracts = 0 AS covered
FROM current_extracts JOIN extract_completeness USING (entity, extract_id) LEFT JOIN nameless USING (entity, day)
GROUP BY entity, day
