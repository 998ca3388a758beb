WITH small AS (SELECT * FROM lookup_records QUALIFY count(*) OVER (PARTITION BY user_id) <= 30)
SELECT
    user_id, user_id AS node_id, 'center' AS role, 'User ' || user_id AS label,
    bool_or(connected_to = user_id) AS has_edge
FROM small
GROUP BY user_id
UNION
SELECT user_id, connected_to, 'neighbour', 'User ' || connected_to, true FROM small WHERE connected_to <> user_id
