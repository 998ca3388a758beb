WITH connections AS (
    SELECT
        arrived_ms // 10000, coalesce(user_id_1, 0) AS source_user, coalesce(user_id_2, 0) AS friend,
        count(*) AS strength
    FROM decoded_messages
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT source_user AS user_id, friend AS connected_to, strength AS connection_strength FROM connections
    UNION
    SELECT friend, source_user, strength FROM connections
)
SEMI JOIN checked_requests USING (user_id)
