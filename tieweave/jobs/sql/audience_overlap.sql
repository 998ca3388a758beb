WITH follows AS (
    SELECT DISTINCT user_id_1 AS member, user_id_2 AS leader FROM initial_edges WHERE user_id_1 <> user_id_2
),
largest AS (SELECT leader, count(*) AS audience FROM follows GROUP BY ALL ORDER BY audience DESC, leader LIMIT 100),
audiences AS (SELECT * FROM follows JOIN largest USING (leader))
SELECT
    a.leader AS user_a, b.leader AS user_b, a.audience AS audience_a, b.audience AS audience_b,
    count(*) AS shared_audience, count(*) / least(a.audience, b.audience) AS overlap_share
FROM audiences a JOIN audiences b ON a.member = b.member AND a.leader < b.leader
GROUP BY a.leader, b.leader, a.audience, b.audience
