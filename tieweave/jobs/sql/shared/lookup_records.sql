SELECT source_user AS user_id, friend AS connected_to, connection_strength FROM stored_connections
UNION
SELECT friend, source_user, connection_strength FROM stored_connections
