WITH closed AS (
    SELECT user_id, count(*) AS links
    FROM history_arcs a
    JOIN history_arcs b USING (user_id)
    JOIN history_links ON user_a = a.neighbour AND user_b = b.neighbour
    GROUP BY ALL
)
SELECT user_id, degree, coalesce(links, 0) AS triangles, coalesce(links / (degree * (degree - 1) / 2), 0) AS clustering
FROM history_degrees LEFT JOIN closed USING (user_id)
