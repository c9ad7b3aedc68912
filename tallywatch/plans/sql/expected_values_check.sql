-- The feed's values that break their column's declared rules.
WITH kinds AS (
    SELECT column_name AS feature, column_type <> 'VARCHAR' AS is_integer
    FROM (DESCRIBE train_contacts)
    WHERE column_name <> 'id'
), cells AS (
    SELECT feature, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * EXCLUDE (id, batch_id, contacted_at, received_at, note)
        FROM current_contacts
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), judged AS (
    SELECT column_name, value,
        is_integer AND try_cast(value AS BIGINT) < min_allowed AS below,
        is_integer AND try_cast(value AS BIGINT) > max_allowed AS above,
        NOT list_contains(allowed_values, value) AS unlisted
    FROM column_specs JOIN kinds ON column_name = kinds.feature LEFT JOIN cells USING (feature)
), counts AS (
    SELECT column_name, count(value) AS n_values, count(value) FILTER (below) AS n_below,
        count(value) FILTER (above) AS n_above, count(value) FILTER (unlisted) AS n_unlisted,
        count(value) FILTER (below OR above OR unlisted) AS n_invalid
    FROM judged
    GROUP BY column_name
)
SELECT column_name, n_values IS NOT NULL AS checked, counts.* EXCLUDE (column_name)
FROM column_specs LEFT JOIN counts USING (column_name)
