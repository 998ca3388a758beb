SELECT filter_id, user_id, matched_value FROM node_matches
