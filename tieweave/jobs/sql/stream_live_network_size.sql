WITH ends AS (
    SELECT unnest([user_id_1, user_id_2]) AS user_id, unnest([user_id_2, user_id_1]) AS neighbour, event_ms
    FROM valid_messages
    WHERE user_id_1 <> user_id_2
)
SELECT user_id, count(*) AS neighbours, list(since_ms ORDER BY since_ms)[31] AS outgrown_ms
FROM (SELECT user_id, neighbour, min(event_ms) AS since_ms FROM ends GROUP BY ALL)
GROUP BY ALL
