WITH stored AS (SELECT DISTINCT * FROM stored_connections),
totals AS (
    SELECT user_id, connected_to, sum(connection_strength) AS connection_strength
    FROM (
        SELECT source_user AS user_id, friend AS connected_to, connection_strength FROM stored
        UNION ALL
        SELECT friend, source_user, connection_strength FROM stored WHERE source_user <> friend
    )
    GROUP BY ALL
),
listed AS (
    SELECT
        user_id, sum(connection_strength)::BIGINT AS listed_strength,
        first(connected_to ORDER BY connection_strength DESC, connected_to) AS listed_first
    FROM lookup_records
    GROUP BY user_id
),
merged AS (
    SELECT
        user_id, sum(connection_strength)::BIGINT AS true_strength,
        first(connected_to ORDER BY connection_strength DESC, connected_to) AS true_first
    FROM totals
    GROUP BY user_id
)
SELECT user_id, listed_strength, true_strength, listed_first, true_first FROM listed JOIN merged USING (user_id)
