SELECT
    connected_to, connection_strength,
    row_number() OVER (ORDER BY connection_strength DESC, connected_to) AS list_rank
FROM lookup_records
WHERE user_id = 7929
