SELECT least(user_id_1, user_id_2) AS user_a, greatest(user_id_1, user_id_2) AS user_b, count(*) AS weight
FROM initial_edges
WHERE user_id_1 <> user_id_2
GROUP BY ALL
