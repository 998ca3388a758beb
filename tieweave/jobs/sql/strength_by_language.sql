SELECT *, connection_strength / nullif(sum(connection_strength) OVER (PARTITION BY source_lang), 0) AS strength_share
FROM (
    SELECT
        coalesce(sender.lang, 'unknown') AS source_lang, coalesce(receiver.lang, 'unknown') AS friend_lang,
        count(DISTINCT (source_user, friend)) AS pairs, sum(connection_strength)::BIGINT AS connection_strength
    FROM (SELECT DISTINCT * FROM stored_connections)
    LEFT JOIN user_languages sender ON sender.user_id = source_user
    LEFT JOIN user_languages receiver ON receiver.user_id = friend
    GROUP BY ALL
)
