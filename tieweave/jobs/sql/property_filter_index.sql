WITH nodes AS (
    SELECT
        'node' AS item_type, [user_id] AS users, nullif(user_id, 0)::VARCHAR AS user_id, display_name, lang, bio,
        nullif(view_count, 0)::VARCHAR AS view_count,
        nullif(is_mature, false)::VARCHAR AS is_mature,
        nullif(is_partner, false)::VARCHAR AS is_partner,
        nullif(churned, false)::VARCHAR AS churned,
        nullif(floor(epoch_us(created_at) / 1000)::BIGINT, 0)::VARCHAR AS created_at,
        nullif(floor(epoch_us(updated_at) / 1000)::BIGINT, 0)::VARCHAR AS updated_at
    FROM user_features
),
edges AS (
    SELECT
        'edge' AS item_type, [user_id_1, user_id_2] AS users, kind,
        nullif(user_id_1, 0)::VARCHAR AS user_id_1, nullif(user_id_2, 0)::VARCHAR AS user_id_2,
        nullif(event_ms, 0)::VARCHAR AS event_ms, nullif(coins, 0)::VARCHAR AS coins
    FROM initial_edges
),
properties AS (
    FROM (UNPIVOT nodes ON COLUMNS(* EXCLUDE (item_type, users)) INTO NAME property_name VALUE match_value)
    UNION ALL
    FROM (UNPIVOT edges ON COLUMNS(* EXCLUDE (item_type, users)) INTO NAME property_name VALUE match_value)
)
SELECT
    item_type, property_name, match_value,
    count(*) AS matching_rows, list_unique(flatten(list(users)))::BIGINT AS selected_nodes
FROM properties
WHERE match_value <> ''
GROUP BY item_type, property_name, match_value
