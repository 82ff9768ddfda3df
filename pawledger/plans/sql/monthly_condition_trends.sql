WITH months AS (
    SELECT date_trunc('month', check_out_time) AS start, condition_group, count(*) AS visits
    FROM ailment_visits WHERE check_out_time IS NOT NULL GROUP BY ALL
)
SELECT strftime(now.start, '%Y-%m') AS month, now.condition_group, now.visits,
    0.1 * CAST(round(1000 * now.visits / sum(now.visits) OVER (PARTITION BY now.start)) AS BIGINT) AS share_pct,
    coalesce(earlier.visits, 0) AS previous_visits,
    0.1 * CAST(round(1000 * (now.visits - earlier.visits) / earlier.visits) AS BIGINT) AS change_pct
FROM months AS now
LEFT JOIN months AS earlier ON earlier.condition_group = now.condition_group AND earlier.start + INTERVAL 1 MONTH = now.start
