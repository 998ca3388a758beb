-- The version that counts for each user and time.
SELECT user_id, make_timestamp(epoch_us(changed_at)) AS valid_from, is_delete, lang, view_count, is_mature, is_partner
FROM (
    SELECT * FROM feature_changes
    UNION ALL BY NAME
    SELECT *, updated_at AS changed_at, false AS is_delete FROM user_features
)
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC NULLS LAST) = 1
