WITH RECURSIVE labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest(list_distinct([user_id_1, user_id_2])) AS id FROM initial_edges)
    UNION ALL
    SELECT neighbour, min(changed.component_id)
    FROM labels changed JOIN history_arcs USING (user_id) JOIN recurring.labels known ON known.user_id = neighbour
    WHERE changed.component_id < known.component_id
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
