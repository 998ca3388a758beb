SELECT
    user_id_1 AS source_user, user_id_2 AS friend, if(sum(weight) < 1e-12, 0, sum(weight)) AS decayed_strength,
    count(*) AS connection_strength, max(event_ms) AS last_event_ms
FROM (SELECT *, pow(0.5, (1743379200000::HUGEINT - event_ms) / 1209600000) AS weight FROM initial_edges)
WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL AND event_ms <= 1743379200000
GROUP BY ALL
