WITH connections AS (
    SELECT source_user, friend, connection_strength, '-infinity'::DOUBLE AS since_ms FROM stored_connections
    UNION ALL
    SELECT user_id_1, user_id_2, count(*), (floor(arrived_ms / 10000) + 1) * 10000 FROM valid_messages GROUP BY ALL
),
records AS (
    SELECT user_id, connected_to, connection_strength, min(since_ms) AS since_ms
    FROM (
        SELECT source_user AS user_id, friend AS connected_to, connection_strength, since_ms FROM connections
        UNION ALL
        SELECT friend, source_user, connection_strength, since_ms FROM connections
    )
    GROUP BY ALL
)
SELECT
    request_id, if(asked.user_id IS NULL, 'error', 'success') AS status, asked.user_id,
    CASE WHEN asked.user_id IS NOT NULL THEN count(connected_to) END AS total_connections,
    first(connected_to ORDER BY connection_strength DESC, connected_to) AS top_connection,
    CASE
        WHEN coalesce(raw_user_id, '') = '' THEN 'no user id was given'
        WHEN NOT regexp_full_match(raw_user_id, '[0-9]+') THEN 'a user id consists of the digits 0 to 9 only'
        WHEN asked.user_id IS NULL THEN 'the user id does not fit in 64 bits'
    END AS message
FROM checked_requests AS asked
LEFT JOIN records ON records.user_id = asked.user_id AND since_ms * 1000 <= epoch_us(requested_at)
GROUP BY request_id, asked.user_id, raw_user_id
