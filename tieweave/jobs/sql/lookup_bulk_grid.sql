SELECT user_id, connected_to, connection_strength, tile // 5 AS grid_row, (tile % 5)::INTEGER AS grid_col
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY connection_strength DESC, connected_to) - 1 AS tile
    FROM lookup_records SEMI JOIN checked_requests USING (user_id)
)
