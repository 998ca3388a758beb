SELECT user_a AS user_id, user_b AS neighbour, weight FROM history_links
UNION ALL
SELECT user_b, user_a, weight FROM history_links
