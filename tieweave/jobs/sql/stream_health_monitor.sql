SELECT
    date_trunc('hour', make_timestamp(arrived_ms * 1000)) AS hour_start, msg_partition,
    count(*) AS received, count(*) FILTER (status <> 'ok') AS invalid,
    count(*) FILTER (lag_ms > 600000) AS late, count(*) FILTER (lag_ms < 0) AS ahead, max(lag_ms) AS max_lag_ms
FROM (SELECT *, CASE WHEN status = 'ok' THEN arrived_ms - event_ms END AS lag_ms FROM decoded_messages)
GROUP BY ALL
