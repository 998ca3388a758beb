SELECT *, 0::DOUBLE AS x, 0::DOUBLE AS y FROM ego_nodes WHERE role = 'center'
UNION ALL
SELECT * EXCLUDE (turn), round(cos(2 * pi() * turn), 6), round(sin(2 * pi() * turn), 6)
FROM (
    SELECT *, (rank() OVER (PARTITION BY user_id ORDER BY node_id) - 1) / count(*) OVER (PARTITION BY user_id) AS turn
    FROM ego_nodes
    WHERE role = 'neighbour'
)
