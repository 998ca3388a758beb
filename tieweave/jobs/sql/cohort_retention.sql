WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS cohort_week
        FROM user_features
    )
)
SELECT
    cohort_week, (event_ms - epoch_ms(cohort_week)) // 604800000 AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM members JOIN initial_edges ON user_id_1 = user_id AND event_ms >= epoch_ms(cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
