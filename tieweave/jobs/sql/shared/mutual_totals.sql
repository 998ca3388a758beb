SELECT
    least(source_user, friend) AS user_a,
    greatest(source_user, friend) AS user_b,
    sum(connection_strength)::BIGINT AS connection_strength,
    sum(if(source_user <= friend, connection_strength, 0))::BIGINT AS a_to_b,
    sum(if(source_user > friend, connection_strength, 0))::BIGINT AS b_to_a
FROM (SELECT DISTINCT * FROM stored_connections)
GROUP BY ALL
