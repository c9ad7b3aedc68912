-- Every value of the feed's features and target, in value order.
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
)
SELECT feature AS column_name, value AS value_text, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
    row_number() OVER (
        PARTITION BY feature ORDER BY if(is_integer, try_cast(value AS BIGINT), 0), value
    ) AS place
FROM cells JOIN kinds USING (feature)
WHERE value IS NOT NULL
GROUP BY feature, is_integer, value
