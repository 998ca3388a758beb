WITH members AS (
    SELECT DISTINCT user_id AS centre_id, unnest([user_id, connected_to]) AS member
    FROM lookup_records SEMI JOIN node_selections USING (user_id)
)
SELECT a.centre_id, user_a, user_b, connection_strength, a.centre_id IN (user_a, user_b) AS touches_centre
FROM mutual_totals
JOIN members a ON a.member = user_a
JOIN members b ON b.member = user_b AND b.centre_id = a.centre_id
WHERE user_a <> user_b
