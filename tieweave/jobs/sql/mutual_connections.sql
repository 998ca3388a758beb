WITH lists AS (SELECT user_id, list(neighbour) AS neighbours FROM history_arcs GROUP BY ALL)
SELECT
    user_a, user_b, len(list_intersect(a.neighbours, b.neighbours)) AS common_neighbours,
    common_neighbours / list_unique(a.neighbours || b.neighbours) AS jaccard
FROM history_links JOIN lists a ON a.user_id = user_a JOIN lists b ON b.user_id = user_b
