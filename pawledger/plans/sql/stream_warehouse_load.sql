WITH merged AS (
    SELECT table_name, last(day ORDER BY day_rank) AS day, last(amount ORDER BY seq) AS amount,
        last(flagged ORDER BY seq) AS is_flagged
    FROM fact_versions GROUP BY table_name, row_key
)
SELECT table_name, day, count(*) AS row_count, count(*) FILTER (is_flagged) AS flagged, sum(amount) AS amount
FROM merged GROUP BY table_name, day
