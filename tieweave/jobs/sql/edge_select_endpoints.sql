SELECT filter_id, user_id, count(*) AS matching_edges FROM edge_matches GROUP BY ALL
