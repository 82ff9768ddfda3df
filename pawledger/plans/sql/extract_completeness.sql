WITH ranked AS (
    SELECT *, readable AND row_number() OVER (
        PARTITION BY entity, extract_id, page_no ORDER BY readable DESC, fetched_at DESC, page_id DESC) = 1 AS counts
    FROM page_sections WHERE entity NOT IN ('staffavailability', 'clientaccsummary')
), extracts AS (
    SELECT entity, extract_id, coalesce(max(declared_records), 0) AS declared_records,
        coalesce(max(declared_pages), 0) AS declared_pages, count(*) FILTER (counts) AS pages_read,
        CAST(coalesce(sum(len(records)) FILTER (counts), 0) AS BIGINT) AS records_read
    FROM ranked GROUP BY entity, extract_id
)
SELECT *, CASE WHEN pages_read = 0 THEN 'unreadable'
    WHEN pages_read < declared_pages OR records_read < declared_records THEN 'incomplete' ELSE 'complete' END AS status
FROM extracts
