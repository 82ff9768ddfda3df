-- Each page with its section, if it has one, and the section's records as a list.
WITH documents AS (
    SELECT *, TRY_CAST(body AS JSON) AS document FROM feed_pages
), sections AS (
    SELECT *, list_filter(
        json_extract(document, '$.*'), lambda value: json_exists(value, '$."@attributes".total_pages')
    )[1] AS section
    FROM documents
), nodes AS (
    SELECT *, json_extract(
        section, '$."' || list_filter(json_keys(section), lambda name: name <> '@attributes')[1] || '"'
    ) AS node
    FROM sections
)
SELECT page_id, entity, extract_id, page_no, request_day, clinic_id, fetched_at,
    section IS NOT NULL AS readable,
    TRY_CAST(regexp_extract(section ->> '$."@attributes".total_pages', '^(\d+)(\.0+)?$', 1) AS BIGINT) AS declared_pages,
    TRY_CAST(regexp_extract(section ->> '$."@attributes".total_records', '^(\d+)(\.0+)?$', 1) AS BIGINT) AS declared_records,
    CASE WHEN json_type(node) = 'ARRAY' THEN json_extract(node, '$[*]')
         WHEN len(json_keys(node)) > 0 THEN [node]
         ELSE [] END AS records
FROM nodes
