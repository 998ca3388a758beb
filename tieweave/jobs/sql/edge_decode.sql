SELECT msg_partition, msg_offset, user_id_1, user_id_2, event_ms, status FROM decoded_messages
