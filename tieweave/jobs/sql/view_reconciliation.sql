SELECT user_id_1, user_id_2, event_ms, coalesce(stored, 0) AS table_rows, coalesce(sent, 0) AS topic_messages
FROM (SELECT user_id_1, user_id_2, event_ms, count(*) AS stored FROM initial_edges GROUP BY ALL)
FULL JOIN (SELECT user_id_1, user_id_2, event_ms, count(*) AS sent FROM valid_messages GROUP BY ALL)
    USING (user_id_1, user_id_2, event_ms)
WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL AND event_ms >= 1743120000000 AND event_ms < 1743379200000
    AND stored IS DISTINCT FROM sent
