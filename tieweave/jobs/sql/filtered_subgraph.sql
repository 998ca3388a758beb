SELECT sender.filter_id, user_id_1 AS source_user, user_id_2 AS friend, count(*) AS connection_strength
FROM initial_edges
JOIN node_matches sender ON sender.user_id = user_id_1
JOIN node_matches receiver ON receiver.user_id = user_id_2 AND receiver.filter_id = sender.filter_id
GROUP BY ALL
