SELECT msg_partition, msg_offset, status AS reason, octet_length(payload) AS payload_bytes
FROM decoded_messages
WHERE status <> 'ok'
