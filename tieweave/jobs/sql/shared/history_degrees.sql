SELECT user_id, count(*) AS degree FROM history_arcs GROUP BY ALL
