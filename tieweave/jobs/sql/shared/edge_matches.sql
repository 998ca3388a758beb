SELECT filter_id, unnest(list_distinct([user_id_1, user_id_2])) AS user_id
FROM view_filters, initial_edges
WHERE item_type = 'edge' AND list_contains(
    match_values, CASE property_name WHEN 'kind' THEN nullif(kind, '') WHEN 'coins' THEN nullif(coins, 0)::VARCHAR END
)
