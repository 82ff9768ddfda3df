SELECT segment, count(total_visits) AS clients, CAST(coalesce(sum(total_visits), 0) AS BIGINT) AS visits,
    coalesce(sum(day_spend), 0) AS day_spend, coalesce(sum(night_spend), 0) AS night_spend
FROM (VALUES ('day_only'), ('night_only'), ('both')) AS segments (segment) LEFT JOIN client_shift_pattern USING (segment)
GROUP BY segment
