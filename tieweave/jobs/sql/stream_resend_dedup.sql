SELECT DISTINCT user_id_1, user_id_2, event_ms FROM valid_messages
