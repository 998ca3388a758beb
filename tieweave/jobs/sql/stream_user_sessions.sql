WITH pauses AS (
    SELECT *, event_ms::HUGEINT - lag(event_ms) OVER (PARTITION BY user_id_1 ORDER BY event_ms) AS pause_ms
    FROM valid_messages
)
SELECT
    user_id_1 AS user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    count(*) AS messages, count(DISTINCT user_id_2) AS receivers
FROM (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY user_id_1 ORDER BY event_ms) AS session_no
    FROM pauses
)
GROUP BY user_id_1, session_no
