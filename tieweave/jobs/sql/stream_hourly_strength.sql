SELECT
    floor(event_ms / 3600000)::BIGINT * 3600000 AS window_start_ms,
    user_id_1 AS source_user, user_id_2 AS friend, count(*) AS connection_strength
FROM valid_messages
GROUP BY ALL
