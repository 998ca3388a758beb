SELECT
    batch_id, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
    (sum(copies * connection_strength) - sum(connection_strength))::BIGINT AS surplus_strength,
    bool_and(copies >= 2) AS replayed
FROM (SELECT *, count(*) AS copies FROM stored_connections GROUP BY ALL)
GROUP BY ALL
