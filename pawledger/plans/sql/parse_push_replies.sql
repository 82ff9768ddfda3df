WITH cut AS (
    SELECT *, string_split(trim(coalesce(reply, ''), E' \t\r\n'), '|') AS fields FROM push_replies
)
SELECT request_id, received_at, fields[1] = 'OK' AS success, nullif(fields[2], '') AS upstream_id,
    nullif(fields[3], '') AS action, reply AS raw
FROM cut
