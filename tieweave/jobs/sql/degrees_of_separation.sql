WITH RECURSIVE reached(centre_id, user_id, hops, via_user) USING KEY (centre_id, user_id) AS (
    SELECT DISTINCT user_id, user_id, 0, NULL::BIGINT FROM node_selections WHERE user_id IS NOT NULL
    UNION ALL
    SELECT ring.centre_id, connected_to, min(ring.hops) + 1, min(ring.user_id)
    FROM reached ring
    JOIN lookup_records USING (user_id)
    ANTI JOIN recurring.reached known ON known.centre_id = ring.centre_id AND known.user_id = connected_to
    GROUP BY ring.centre_id, connected_to
)
SELECT * FROM reached
