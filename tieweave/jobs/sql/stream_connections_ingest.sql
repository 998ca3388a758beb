SELECT coalesce(user_id_1, 0) AS source_user, coalesce(user_id_2, 0) AS friend, count(*) AS connection_strength
FROM decoded_messages
GROUP BY ALL
