WITH latest AS (
    SELECT * FROM feature_versions
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC NULLS LAST) = 1
)
SELECT user_id, display_name, lang, view_count, is_mature, is_partner, valid_from AS updated_at
FROM latest LEFT JOIN (SELECT user_id, display_name FROM user_features) USING (user_id)
WHERE NOT is_delete
