SELECT
    user_id,
    count(*) AS total_connections, count(*) <= 30 AS drawable,
    count(DISTINCT connected_to) AS neighbours, count(DISTINCT connected_to) <= 30 AS drawable_merged
FROM lookup_records
GROUP BY ALL
