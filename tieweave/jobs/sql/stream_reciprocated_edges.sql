SELECT
    sent.msg_partition, sent.msg_offset, sent.user_id_1, sent.user_id_2,
    min(reply.event_ms - sent.event_ms) AS reply_delay_ms
FROM valid_messages sent
JOIN valid_messages reply ON reply.user_id_1 = sent.user_id_2 AND reply.user_id_2 = sent.user_id_1
WHERE sent.user_id_1 <> sent.user_id_2 AND reply.event_ms::HUGEINT - sent.event_ms BETWEEN 1 AND 600000
GROUP BY ALL
