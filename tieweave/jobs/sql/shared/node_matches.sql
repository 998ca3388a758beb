SELECT filter_id, user_id, CASE property_name
    WHEN 'display_name' THEN nullif(display_name, '')
    WHEN 'lang' THEN nullif(lang, '')
    WHEN 'view_count' THEN nullif(view_count, 0)::VARCHAR
    WHEN 'is_mature' THEN nullif(is_mature, false)::VARCHAR
    WHEN 'is_partner' THEN nullif(is_partner, false)::VARCHAR
END AS matched_value
FROM view_filters, user_features
WHERE item_type = 'node' AND list_contains(match_values, matched_value)
