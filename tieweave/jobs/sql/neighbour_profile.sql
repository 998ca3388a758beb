SELECT
    user_id, count(*) AS neighbours, count(*) FILTER (is_partner) AS partner_neighbours,
    first(lang ORDER BY speakers DESC, lang) AS top_lang, median(view_count::DOUBLE) AS median_views
FROM (
    SELECT arcs.user_id, lang, is_partner, view_count, count(lang) OVER (PARTITION BY arcs.user_id, lang) AS speakers
    FROM history_arcs arcs LEFT JOIN user_languages ON user_languages.user_id = neighbour
)
GROUP BY ALL
