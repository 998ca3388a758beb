SELECT DISTINCT
    degree, count(*) OVER (PARTITION BY degree) AS user_count, cume_dist() OVER (ORDER BY degree) AS share_at_most
FROM (SELECT coalesce(degree, 0) AS degree FROM history_degrees FULL JOIN user_features USING (user_id))
