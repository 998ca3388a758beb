WITH totals AS (
    SELECT
        (SELECT count(*) FROM history_degrees) AS user_count,
        (SELECT count(*) FROM history_links) AS link_count,
        (SELECT count(DISTINCT (user_id_1, user_id_2)) FROM initial_edges WHERE user_id_1 <> user_id_2) AS directions,
        max(near.degree) AS max_degree,
        corr(near.degree, far.degree) AS correlation
    FROM history_arcs
    JOIN history_degrees near USING (user_id)
    JOIN history_degrees far ON far.user_id = neighbour
)
SELECT
    user_count, link_count, max_degree,
    link_count / nullif(user_count * (user_count - 1) / 2, 0) AS density,
    (directions - link_count) / nullif(link_count, 0) AS reciprocity,
    if(isnan(correlation), NULL, correlation) AS assortativity
FROM totals
