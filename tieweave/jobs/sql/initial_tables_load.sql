WITH layout AS (
    SELECT 'initial_edges' AS table_name, column_name, column_type, row_number() OVER () AS column_no
    FROM (DESCRIBE initial_edges)
    UNION ALL
    SELECT 'user_features', column_name, column_type, row_number() OVER () FROM (DESCRIBE user_features)
),
counts AS (
    SELECT 'initial_edges' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM initial_edges
    UNION ALL BY NAME
    SELECT 'user_features' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM user_features
)
SELECT
    table_name, column_name, column_no::INTEGER AS column_no,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type,
    row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
JOIN layout USING (table_name, column_name)
