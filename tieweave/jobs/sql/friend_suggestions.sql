WITH two_steps AS (
    SELECT a.user_id, b.user_id AS suggested_user, count(*) AS common_neighbours
    FROM history_arcs a JOIN history_arcs b ON a.neighbour = b.neighbour AND a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_neighbours DESC, suggested_user)::INTEGER AS list_rank
FROM two_steps ANTI JOIN history_arcs linked ON linked.user_id = two_steps.user_id AND neighbour = suggested_user
QUALIFY list_rank <= 10
