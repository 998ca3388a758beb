WITH states AS (
    SELECT *, if(is_delete, 'deleted', json_array(lang, view_count, is_mature, is_partner)::VARCHAR) AS state
    FROM feature_versions
),
periods AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    user_id, (count(*) FILTER (NOT is_delete) OVER in_time) AS version_no,
    lang, view_count, is_mature, is_partner, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM periods
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT is_delete
