WITH deleted AS (SELECT user_id FROM feature_changes GROUP BY ALL HAVING last(is_delete ORDER BY changed_at, change_id))
SELECT source_user, friend, connection_strength, batch_id
FROM stored_connections
WHERE source_user NOT IN (FROM deleted) AND friend NOT IN (FROM deleted)
