-- One row per record, with absent properties as null and its rank in feed order as seq.
WITH unnested AS (
    SELECT page_id, entity, request_day, fetched_at,
        generate_subscripts(records, 1) AS record_pos, unnest(records) AS raw
    FROM page_sections
)
SELECT page_id, entity, request_day, CAST(record_pos AS INTEGER) AS record_pos,
    row_number() OVER (ORDER BY fetched_at, page_id, record_pos) AS seq,
    CAST(regexp_replace(raw, '(\w"):(""|\{\})', '\1:null', 'g') AS JSON) AS record
FROM unnested
