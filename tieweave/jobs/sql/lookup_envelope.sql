WITH response AS (
    SELECT
        'success' AS status,
        7929::BIGINT AS user_id,
        coalesce(
            list(struct_pack(connected_to, connection_strength) ORDER BY connection_strength DESC, connected_to), []
        )
            AS connections,
        count(*) AS total_connections
    FROM lookup_records
    WHERE lookup_records.user_id = 7929
)
SELECT status, user_id, total_connections, to_json(response)::VARCHAR AS body FROM response
