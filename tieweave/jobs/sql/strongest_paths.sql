WITH RECURSIVE reached(user_id, distance) USING KEY (user_id) AS (
    SELECT 7929::BIGINT, 0::DOUBLE
    UNION ALL
    SELECT neighbour, min(changed.distance + 1 / weight)
    FROM reached changed JOIN history_arcs USING (user_id)
    LEFT JOIN recurring.reached known ON known.user_id = neighbour
    WHERE known.distance IS NULL OR changed.distance + 1 / weight < known.distance
    GROUP BY neighbour
)
SELECT * FROM reached
