SELECT
    user_id, (place - 1) // 1000 + 1 AS page, count(*)::INTEGER AS records,
    to_json(list(struct_pack(connected_to, connection_strength) ORDER BY place))::VARCHAR AS body
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY connection_strength DESC, connected_to) AS place
    FROM lookup_records SEMI JOIN checked_requests USING (user_id)
)
GROUP BY ALL
