SELECT '{"user_id_1":' || user_id_1 || ',"user_id_2":' || user_id_2 || ',"timestamp":' || event_ms || '}' AS payload
FROM initial_edges
WHERE payload IS NOT NULL
