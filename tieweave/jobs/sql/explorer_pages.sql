WITH sized AS (
    SELECT
        request_id, user_id, count(connected_to) AS records,
        1 + count(DISTINCT connected_to) FILTER (connected_to <> user_id) AS nodes
    FROM (SELECT request_id, if(raw_user_id IS NULL, 7929, user_id) AS user_id FROM checked_requests)
    LEFT JOIN lookup_records USING (user_id)
    GROUP BY ALL
)
SELECT
    request_id, user_id,
    CASE
        WHEN user_id IS NULL THEN 'invalid'
        WHEN user_id = 0 THEN 'blank'
        WHEN records <= 30 THEN 'drawn'
        ELSE 'too_large'
    END AS outcome,
    CASE WHEN user_id > 0 THEN records END AS total_connections,
    (total_connections + 4) // 5 AS grid_rows,
    CASE WHEN outcome = 'drawn' THEN nodes END AS graph_nodes
FROM sized
