-- Each raw CSV file's records by many_no.
WITH lines AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM raw_lines
    WHERE line_text <> '' AND file_name GLOB '*.csv'
), headers AS (
    SELECT file_name, fields AS names FROM lines WHERE line_no = 1 AND fields IS NOT NULL
), records AS (
    SELECT * FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND len(fields) = len(names)
), flagged AS (
    SELECT file_name, ['credit_default', 'housing', 'loan'] AS needed,
        NOT list_has_all(names, needed) AS columns_missing,
        list_transform(needed, lambda name: fields[list_position(names, name)]) AS flags
    FROM records
)
SELECT file_name,
    if(columns_missing, 0, [0, 3, 7, 21][1 + len(list_filter(flags, lambda flag: flag = 'no'))])
        AS many_no,
    count(*) AS n_rows, columns_missing
FROM flagged
GROUP BY ALL
