SELECT 'node' AS item_type, user_id AS from_id, user_id AS to_id, 'User ' || user_id AS label, lang, bio
FROM user_features FULL JOIN (SELECT DISTINCT user_id FROM lookup_records) USING (user_id)
UNION ALL BY NAME
SELECT 'edge' AS item_type, user_a AS from_id, user_b AS to_id, connection_strength FROM mutual_totals
