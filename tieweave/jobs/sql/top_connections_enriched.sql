WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY connection_strength DESC, connected_to)::INTEGER AS list_rank
    FROM (
        SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS connected_to, connection_strength
        FROM mutual_totals
        WHERE user_a <> user_b
    )
)
SELECT ranked.*, display_name, lang, view_count
FROM ranked LEFT JOIN user_features ON user_features.user_id = connected_to
WHERE list_rank <= 30
