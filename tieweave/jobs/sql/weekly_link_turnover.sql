WITH used AS (
    SELECT DISTINCT
        least(user_id_1, user_id_2) AS user_a, greatest(user_id_1, user_id_2) AS user_b,
        floor((floor(event_ms / 86400000) + 3) / 7)::BIGINT * 7 - 3 AS monday
    FROM initial_edges
    WHERE user_id_1 <> user_id_2 AND event_ms IS NOT NULL
),
this_week AS (SELECT *, monday = min(monday) OVER (PARTITION BY user_a, user_b) AS is_first FROM used),
week_before AS (SELECT user_a, user_b, monday + 7 AS monday, true AS was_used FROM used)
SELECT
    monday AS monday_epoch_day,
    count(*) FILTER (is_first) AS new_links,
    count(*) FILTER (NOT is_first AND was_used) AS kept_links,
    count(*) FILTER (NOT is_first AND was_used IS NULL) AS resumed_links,
    count(*) FILTER (is_first IS NULL) AS lapsed_links
FROM this_week FULL JOIN week_before USING (user_a, user_b, monday)
GROUP BY monday
HAVING count(is_first) > 0
