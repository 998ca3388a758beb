SELECT
    msg_partition, msg_offset, user_id_2, event_ms, coalesce(NOT is_delete, false) AS has_features,
    if(is_delete, NULL, lang) AS lang,
    if(is_delete, NULL, view_count) AS view_count,
    if(is_delete, NULL, is_partner) AS is_partner
FROM valid_messages
LEFT JOIN feature_versions
    ON user_id = user_id_2 AND (valid_from IS NULL OR epoch_us(valid_from) <= event_ms::HUGEINT * 1000)
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY valid_from DESC NULLS LAST) = 1
