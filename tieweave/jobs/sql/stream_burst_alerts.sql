SELECT
    user_id_1 AS user_id, floor(event_ms / 60000)::BIGINT * 60000 AS minute_start_ms,
    count(DISTINCT user_id_2) AS receivers, count(*) AS messages
FROM valid_messages
WHERE user_id_1 <> user_id_2
GROUP BY ALL
HAVING receivers >= 10
