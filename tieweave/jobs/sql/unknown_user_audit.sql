SELECT user_id, count(*) FILTER (side = 'history') AS history_edges, count(*) FILTER (side = 'topic') AS topic_messages
FROM (
    SELECT unnest(list_distinct([user_id_1, user_id_2])) AS user_id, 'history' AS side FROM initial_edges
    UNION ALL
    SELECT unnest(list_distinct([user_id_1, user_id_2])), 'topic' FROM valid_messages
)
ANTI JOIN user_features USING (user_id)
GROUP BY ALL
