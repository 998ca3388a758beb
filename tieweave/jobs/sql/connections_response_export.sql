WITH lists AS (
    SELECT user_id, list(struct_pack(connected_to, connection_strength) ORDER BY connection_strength DESC, connected_to)
        AS records
    FROM lookup_records
    GROUP BY ALL
)
SELECT 'success' AS status, user_id, coalesce(records, []) AS connections, len(connections) AS total_connections
FROM (SELECT DISTINCT user_id FROM checked_requests WHERE user_id IS NOT NULL)
LEFT JOIN lists USING (user_id)
