SELECT * FROM decoded_messages WHERE status = 'ok'
