-- Each raw file's columns with their inferred types and roles.
WITH lines AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM raw_lines
    WHERE line_text <> ''
), headers AS (
    SELECT file_name, fields AS names FROM lines WHERE line_no = 1 AND fields IS NOT NULL
), records AS (
    SELECT * FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND len(fields) = len(names)
), declared AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM headers
), cells AS (
    SELECT declared.*, fields[column_no] AS field FROM declared LEFT JOIN records USING (file_name)
)
SELECT file_name, column_no::INT AS column_no, column_name, count(field) AS n_records,
    count(*) FILTER (field = '') AS n_empty,
    CASE WHEN n_records = n_empty THEN 'double'
        WHEN bool_and(regexp_full_match(field, '(-?[0-9]{1,18})?')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'double'
        ELSE 'string'
    END AS data_type,
    CASE WHEN column_name = 'id' THEN 'key'
        WHEN column_name = 'y' THEN 'target'
        WHEN column_name IN ['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']
            THEN 'numerical'
        WHEN data_type = 'string' OR column_name IN [
            'job', 'marital', 'education', 'credit_default', 'housing', 'loan', 'contact',
            'contact_day', 'contact_month', 'poutcome'
        ] THEN 'categorical'
        ELSE 'numerical'
    END AS column_role
FROM cells
GROUP BY file_name, column_no, column_name
