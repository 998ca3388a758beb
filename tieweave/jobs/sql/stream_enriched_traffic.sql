SELECT
    make_timestamp(arrived_ms * 1000)::DATE AS arrival_day, coalesce(sender.lang, 'unknown') AS sender_lang,
    count(*) AS messages,
    count(*) FILTER (receiver.is_partner) AS to_partners,
    count(*) FILTER (receiver.lang = sender.lang) AS same_language
FROM valid_messages
LEFT JOIN user_languages sender ON sender.user_id = user_id_1
LEFT JOIN user_languages receiver ON receiver.user_id = user_id_2
GROUP BY ALL
