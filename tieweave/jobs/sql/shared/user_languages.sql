-- A language that is not known is null here.
SELECT user_id, nullif(lower(trim(lang, ' ')), '') AS lang, is_partner, view_count FROM user_features
