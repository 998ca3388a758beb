SELECT
    request_id, if(user_id IS NULL, 'error', 'success') AS status, user_id,
    CASE WHEN user_id IS NOT NULL THEN count(connected_to) END AS total_connections,
    first(connected_to ORDER BY connection_strength DESC, connected_to) AS top_connection
FROM checked_requests LEFT JOIN lookup_records USING (user_id)
GROUP BY request_id, user_id
