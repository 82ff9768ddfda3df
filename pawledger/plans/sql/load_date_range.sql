WITH merged AS (
    SELECT table_name, min(seq) > 0 AS is_new, last(day ORDER BY day_rank) AS day, last(amount ORDER BY seq) AS amount
    FROM fact_versions WHERE seq = 0 OR request_day BETWEEN '2026-04-15' AND '2026-06-15'
    GROUP BY table_name, row_key
)
SELECT table_name, day, count(*) AS row_count, count(*) FILTER (is_new) AS inserted, sum(amount) AS amount
FROM merged GROUP BY table_name, day
