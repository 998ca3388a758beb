SELECT *, row_number() OVER (ORDER BY connection_strength DESC, user_a, user_b)::INTEGER AS list_rank
FROM mutual_totals
WHERE user_a <> user_b
QUALIFY list_rank <= 100
