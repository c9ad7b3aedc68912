-- Each training column's role, description and observed values.
WITH roles AS (
    SELECT column_name,
        CASE WHEN column_name IN ['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']
            THEN 'numerical' WHEN column_name = 'y' THEN 'target' ELSE 'categorical'
        END AS column_role
    FROM (DESCRIBE train_contacts)
    WHERE column_name <> 'id'
), cells AS (
    SELECT feature, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * EXCLUDE (id)
        FROM train_contacts
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)
SELECT column_name, column_role, description, count(DISTINCT value) AS n_distinct,
    min(try_cast(value AS BIGINT)) FILTER (column_role = 'numerical') AS min_value,
    max(try_cast(value AS BIGINT)) FILTER (column_role = 'numerical') AS max_value,
    CASE WHEN column_role <> 'numerical' AND n_distinct <= 100
        THEN list_sort(list_distinct(list(value)))
    END AS categories
FROM roles LEFT JOIN column_specs USING (column_name) LEFT JOIN cells ON feature = column_name
GROUP BY column_name, column_role, description
