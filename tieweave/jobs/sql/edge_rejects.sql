SELECT msg_partition, status, count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM decoded_messages
GROUP BY ALL
