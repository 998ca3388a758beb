SELECT *, coalesce(batch_id - lag(batch_id) OVER (ORDER BY batch_id) - 1, 0) AS empty_batches_before
FROM (
    SELECT
        arrived_ms // 10000 AS batch_id, count(*) AS received_records,
        count(DISTINCT (coalesce(user_id_1, 0), coalesce(user_id_2, 0))) AS connections_processed
    FROM decoded_messages
    GROUP BY ALL
)
