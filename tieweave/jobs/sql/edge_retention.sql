SELECT
    user_id_1 AS source_user, user_id_2 AS friend,
    count(*) FILTER (event_ms < 1740787200000) AS archived_edges,
    count(*) FILTER (event_ms >= 1740787200000) AS kept_edges
FROM initial_edges
WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
