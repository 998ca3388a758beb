WITH RECURSIVE arcs AS (
    SELECT user_id, neighbour, unnest(['before', 'after']) AS moment FROM history_arcs
    UNION
    SELECT unnest([user_id_1, user_id_2]), unnest([user_id_2, user_id_1]), 'after'
    FROM valid_messages
    WHERE user_id_1 <> user_id_2
),
labels(moment, user_id, label) USING KEY (moment, user_id) AS (
    SELECT DISTINCT moment, user_id, user_id FROM arcs
    UNION ALL
    SELECT arcs.moment, neighbour, min(changed.label)
    FROM labels changed
    JOIN arcs USING (moment, user_id)
    JOIN recurring.labels known ON known.moment = arcs.moment AND known.user_id = neighbour
    WHERE changed.label < known.label
    GROUP BY arcs.moment, neighbour
)
SELECT
    user_id,
    min(label) FILTER (moment = 'before') AS old_component_id,
    min(label) FILTER (moment = 'after') AS component_id
FROM labels
GROUP BY ALL
