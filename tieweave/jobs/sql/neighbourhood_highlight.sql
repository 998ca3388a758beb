WITH ring_0 AS (SELECT * FROM node_selections WHERE user_id IS NOT NULL),
ring_1 AS (SELECT DISTINCT selection_id, connected_to AS user_id FROM ring_0 JOIN lookup_records USING (user_id)),
ring_2 AS (SELECT selection_id, connected_to AS user_id FROM ring_1 JOIN lookup_records USING (user_id))
SELECT selection_id, user_id AS node_id, min(hop) AS hop
FROM (SELECT *, 0 AS hop FROM ring_0 UNION SELECT *, 1 FROM ring_1 UNION SELECT *, 2 FROM ring_2)
GROUP BY ALL
UNION
SELECT selection_id, connected_to, NULL FROM node_selections, lookup_records WHERE node_selections.user_id IS NULL
