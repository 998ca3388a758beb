SELECT
    user_id_1 AS source_user, user_id_2 AS friend,
    count(*) FILTER (side = 'batch') AS batch_strength,
    count(*) FILTER (side = 'speed') AS speed_strength,
    count(*) AS connection_strength
FROM (
    SELECT user_id_1, user_id_2, 'batch' AS side FROM initial_edges WHERE event_ms IS NULL OR event_ms < 1743379200000
    UNION ALL
    SELECT user_id_1, user_id_2, 'speed' FROM valid_messages WHERE event_ms >= 1743379200000
)
WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
GROUP BY ALL
