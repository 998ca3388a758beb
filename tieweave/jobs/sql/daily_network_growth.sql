WITH ends AS (
    SELECT
        unnest([user_id_1, user_id_2]) AS user_id, unnest([user_id_2, user_id_1]) AS other,
        floor(event_ms / 86400000)::BIGINT AS epoch_day
    FROM initial_edges
    WHERE user_id_1 <> user_id_2 AND event_ms IS NOT NULL
),
firsts AS (
    SELECT
        *,
        epoch_day = min(epoch_day) OVER (PARTITION BY user_id) AS is_new_user,
        epoch_day = min(epoch_day) OVER (PARTITION BY user_id, other) AS is_new_link
    FROM ends
),
days AS (
    SELECT
        epoch_day, count(*) // 2 AS edge_count, count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) FILTER (is_new_user) AS new_users,
        count(DISTINCT (user_id, other)) FILTER (is_new_link) // 2 AS new_links
    FROM firsts
    GROUP BY ALL
)
SELECT
    *,
    sum(new_users) OVER (ORDER BY epoch_day)::BIGINT AS total_users,
    sum(new_links) OVER (ORDER BY epoch_day)::BIGINT AS total_links
FROM days
