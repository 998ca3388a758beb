WITH audiences AS (
    SELECT
        (floor(event_ms / 21600000)::BIGINT - back) * 21600000 AS window_start_ms,
        user_id_2 AS user_id, count(DISTINCT user_id_1) AS senders
    FROM valid_messages, range(4) AS slides(back)
    WHERE user_id_1 <> user_id_2
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY senders DESC, user_id)::INTEGER AS list_rank
FROM audiences
QUALIFY list_rank <= 10
