SELECT *, row_number() OVER (ORDER BY connection_strength DESC, connected_to) AS list_rank
FROM (
    SELECT if(user_a = 7929, user_b, user_a) AS connected_to, connection_strength
    FROM mutual_totals
    WHERE 7929 IN (user_a, user_b)
)
