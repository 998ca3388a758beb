SELECT
    msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_messages,
    make_timestamp(epoch_us(lag(broker_ts) OVER in_order)) AS before_ts,
    make_timestamp(epoch_us(broker_ts)) AS after_ts
FROM edge_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
