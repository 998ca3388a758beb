SELECT arrived_ms // 10000 AS batch_id, user_id_1 AS source_user, user_id_2 AS friend, count(*) AS connection_strength
FROM valid_messages
GROUP BY ALL
