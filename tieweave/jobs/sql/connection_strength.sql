SELECT user_id_1 AS source_user, user_id_2 AS friend, count(*) AS connection_strength
FROM initial_edges
WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
GROUP BY ALL
