SELECT *, 'history' AS origin FROM initial_edges
UNION ALL
SELECT *, NULL, NULL, 'topic'
FROM (
    SELECT user_id_1, user_id_2, event_ms FROM valid_messages
    EXCEPT
    SELECT user_id_1, user_id_2, event_ms FROM initial_edges
)
