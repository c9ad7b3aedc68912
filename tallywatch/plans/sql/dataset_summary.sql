-- The shape, columns and missing cells of each contact table.
WITH columns AS (
    SELECT 'train_contacts' AS table_name, row_number() OVER () AS place, *
    FROM (DESCRIBE train_contacts)
    UNION ALL
    SELECT 'test_contacts' AS table_name, row_number() OVER () AS place, *
    FROM (DESCRIBE test_contacts)
    UNION ALL
    SELECT 'current_contacts' AS table_name, row_number() OVER () AS place, *
    FROM (DESCRIBE current_contacts)
), sizes AS (
    SELECT 'train_contacts' AS table_name, list_sum([*COLUMNS(*)]) AS n_null
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM train_contacts)
    UNION ALL
    SELECT 'test_contacts' AS table_name, list_sum([*COLUMNS(*)]) AS n_null
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM test_contacts)
    UNION ALL
    SELECT 'current_contacts' AS table_name, list_sum([*COLUMNS(*)]) AS n_null
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM current_contacts)
)
SELECT table_name,
    (SELECT count(*) FROM sizes WHERE sizes.table_name = columns.table_name) AS n_rows,
    count(*)::INT AS n_columns, string_agg(column_name, ',' ORDER BY place) AS column_names,
    (SELECT coalesce(sum(n_null), 0)::BIGINT FROM sizes WHERE sizes.table_name = columns.table_name)
        AS n_missing,
    count(*) FILTER (column_type LIKE '%INT%')::INT AS n_integer_columns,
    count(*) FILTER (column_type = 'VARCHAR')::INT AS n_text_columns,
    count(*) FILTER (column_type LIKE 'TIMESTAMP%')::INT AS n_timestamp_columns
FROM columns
GROUP BY table_name
