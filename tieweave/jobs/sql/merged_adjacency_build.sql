SELECT user_a AS user_id, user_b AS connected_to, connection_strength FROM mutual_totals
UNION
SELECT user_b, user_a, connection_strength FROM mutual_totals
