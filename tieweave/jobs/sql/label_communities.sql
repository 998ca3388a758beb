WITH RECURSIVE voters AS (SELECT user_id, neighbour FROM history_arcs UNION SELECT user_id, user_id FROM history_arcs),
labels(step, user_id, label) AS (
    SELECT DISTINCT 0, user_id, user_id FROM history_arcs
    UNION ALL
    SELECT step + 1, neighbour, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT step, neighbour, label, count(*) AS votes
        FROM labels JOIN voters USING (user_id)
        WHERE step < 10
        GROUP BY ALL
    )
    GROUP BY step, neighbour
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM labels WHERE step = 10
