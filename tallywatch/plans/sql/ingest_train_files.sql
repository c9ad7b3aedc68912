-- The readable lines of the raw training files, typed.
WITH lines AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM raw_lines
    WHERE line_text <> '' AND file_name GLOB '*train*.csv'
), headers AS (
    SELECT file_name, fields AS names FROM lines WHERE line_no = 1 AND fields IS NOT NULL
), records AS (
    SELECT * FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND len(fields) = len(names)
), named AS (
    SELECT file_name, line_no,
        nullif(fields[list_position(names, 'id')], '') AS id,
        nullif(fields[list_position(names, 'age')], '') AS age,
        nullif(fields[list_position(names, 'job')], '') AS job,
        nullif(fields[list_position(names, 'marital')], '') AS marital,
        nullif(fields[list_position(names, 'education')], '') AS education,
        nullif(fields[list_position(names, 'credit_default')], '') AS credit_default,
        nullif(fields[list_position(names, 'balance')], '') AS balance,
        nullif(fields[list_position(names, 'housing')], '') AS housing,
        nullif(fields[list_position(names, 'loan')], '') AS loan,
        nullif(fields[list_position(names, 'contact')], '') AS contact,
        nullif(fields[list_position(names, 'contact_day')], '') AS contact_day,
        nullif(fields[list_position(names, 'contact_month')], '') AS contact_month,
        nullif(fields[list_position(names, 'duration')], '') AS duration,
        nullif(fields[list_position(names, 'campaign')], '') AS campaign,
        nullif(fields[list_position(names, 'pdays')], '') AS pdays,
        nullif(fields[list_position(names, 'previous')], '') AS previous,
        nullif(fields[list_position(names, 'poutcome')], '') AS poutcome,
        nullif(fields[list_position(names, 'y')], '') AS y
    FROM records
)
SELECT * REPLACE (
    try_cast(id AS BIGINT) AS id,
    try_cast(age AS INT) AS age,
    try_cast(balance AS BIGINT) AS balance,
    try_cast(contact_day AS INT) AS contact_day,
    try_cast(duration AS INT) AS duration,
    try_cast(campaign AS INT) AS campaign,
    try_cast(pdays AS INT) AS pdays,
    try_cast(previous AS INT) AS previous,
    try_cast(y AS INT) AS y
)
FROM named
WHERE id IS NOT NULL
    AND list_bool_and(list_transform([id, balance], lambda field: field IS NULL
        OR regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL))
    AND list_bool_and(list_transform(
        [age, contact_day, duration, campaign, pdays, previous, y], lambda field: field IS NULL
        OR regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL))
