WITH arcs AS (SELECT * FROM history_arcs JOIN history_degrees USING (user_id))
SELECT
    a.user_id AS user_a, b.user_id AS user_b,
    count(*) AS common_neighbours, count(*) / (a.degree + b.degree - count(*)) AS jaccard
FROM arcs a JOIN arcs b ON a.neighbour = b.neighbour AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.degree, b.degree
HAVING common_neighbours >= 5 AND jaccard >= 0.5
