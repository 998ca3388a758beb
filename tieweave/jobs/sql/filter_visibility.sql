WITH nodes AS (SELECT user_id FROM user_features UNION SELECT unnest([user_id_1, user_id_2]) FROM initial_edges),
selected AS (SELECT filter_id, user_id, true AS is_selected FROM node_matches UNION SELECT *, true FROM edge_matches)
SELECT filter_id, user_id AS node_id, is_selected IS NULL AND filter_id IN (SELECT filter_id FROM selected) AS hidden
FROM (SELECT filter_id, user_id FROM view_filters, nodes WHERE user_id IS NOT NULL)
LEFT JOIN selected USING (filter_id, user_id)
