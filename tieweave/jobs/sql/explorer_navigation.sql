WITH steps AS (
    SELECT *, lag(user_id) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS came_from
    FROM checked_requests
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (
        FROM lookup_records r WHERE r.user_id = steps.user_id AND connected_to = came_from AND connected_to <> r.user_id
    ) AS followed
    FROM steps
),
runs AS (
    SELECT *, count(*) FILTER (NOT followed) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS run
    FROM judged
)
SELECT
    session_id, count(*) AS requests, count(DISTINCT user_id) AS users_viewed,
    count(*) FILTER (followed) AS followed_steps, max(trail) AS longest_trail
FROM (SELECT *, count(*) FILTER (followed) OVER (PARTITION BY session_id, run) AS trail FROM runs)
GROUP BY ALL
