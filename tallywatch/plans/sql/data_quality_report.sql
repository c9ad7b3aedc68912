-- The reference and the feed, profiled side by side.
WITH sides AS (
    SELECT true AS is_reference, * FROM train_contacts
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM current_contacts
), cells AS (
    SELECT is_reference, feature, value
    FROM (SELECT is_reference, COLUMNS(* EXCLUDE (is_reference))::VARCHAR FROM (
        SELECT is_reference,
            * EXCLUDE (is_reference, id, batch_id, contacted_at, received_at, note)
        FROM sides
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_reference))))
), typed AS (
    SELECT *, CASE WHEN feature IN ['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']
        THEN value::BIGINT END AS number
    FROM cells
), tops AS (
    SELECT is_reference, feature, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY is_reference, feature, value
    QUALIFY rank() OVER (PARTITION BY is_reference, feature ORDER BY top_count DESC, value) = 1
), subjects AS (
    SELECT unnest([true, false]) AS is_reference, column_name AS feature
    FROM (DESCRIBE train_contacts)
    WHERE column_name <> 'id'
)
SELECT if(is_reference, 'reference', 'current') AS side, feature AS column_name,
    count(typed.feature) AS n_rows, n_rows - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct, top_value, top_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    stddev_samp(number) AS std_value, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS q2, quantile_cont(number, 0.75) AS q3
FROM subjects
    LEFT JOIN typed USING (is_reference, feature) LEFT JOIN tops USING (is_reference, feature)
GROUP BY is_reference, feature, top_value, top_count
