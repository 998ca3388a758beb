SELECT
    source_user, friend, sum(connection_strength)::BIGINT AS connection_strength,
    count(DISTINCT batch_id) AS batches, max(batch_id) AS last_batch_id
FROM (SELECT DISTINCT * FROM stored_connections)
GROUP BY ALL
