SELECT source_user, friend, sum(connection_strength)::BIGINT AS connection_strength, max(event_ms) AS last_event_ms
FROM (
    SELECT DISTINCT * FROM stored_connections
    UNION ALL BY NAME
    SELECT user_id_1 AS source_user, user_id_2 AS friend, 1 AS connection_strength, event_ms FROM valid_messages
)
GROUP BY ALL
