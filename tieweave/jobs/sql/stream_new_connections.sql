SELECT *
FROM (
    SELECT
        least(user_id_1, user_id_2) AS user_a, greatest(user_id_1, user_id_2) AS user_b,
        min(event_ms) AS first_ms, first(user_id_1 ORDER BY event_ms, user_id_1) AS initiator
    FROM valid_messages
    WHERE user_id_1 <> user_id_2
    GROUP BY ALL
)
ANTI JOIN history_links USING (user_a, user_b)
