WITH requests AS (SELECT DISTINCT request_id, kind FROM push_requests),
replies AS (SELECT DISTINCT * FROM parse_push_replies)
SELECT request_id, kind, count(received_at) AS attempts,
    CASE bool_or(success) WHEN true THEN 'delivered' WHEN false THEN 'failed' ELSE 'unanswered' END AS status,
    min(received_at) FILTER (success) AS delivered_at,
    first(upstream_id ORDER BY received_at, raw) FILTER (success) AS upstream_id
FROM requests LEFT JOIN replies USING (request_id) GROUP BY request_id, kind
