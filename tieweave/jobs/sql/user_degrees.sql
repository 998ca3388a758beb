WITH roles AS (
    SELECT
        unnest([user_id_1, user_id_2]) AS user_id,
        unnest([user_id_2, user_id_1]) AS other,
        unnest([true, false]) AS sends
    FROM initial_edges
    WHERE user_id_1 <> user_id_2
)
SELECT
    user_id, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received,
    count(DISTINCT other) FILTER (sends) AS out_degree, count(DISTINCT other) FILTER (NOT sends) AS in_degree,
    out_degree + in_degree - count(DISTINCT other) AS mutual_degree, count(DISTINCT other) AS degree
FROM roles
GROUP BY user_id
