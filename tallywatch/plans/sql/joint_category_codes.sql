-- One category dictionary for the reference and the feed.
WITH sides AS (
    SELECT true AS is_reference, * FROM train_contacts
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM current_contacts
), cells AS (
    SELECT is_reference, feature, coalesce(value, 'missing') AS value
    FROM (SELECT is_reference, COLUMNS(* EXCLUDE (is_reference))::VARCHAR FROM (
        SELECT is_reference, job, marital, education, credit_default, housing, loan, contact,
            contact_month, poutcome
        FROM sides
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_reference))))
)
SELECT feature, value AS category,
    row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code,
    count(*) FILTER (is_reference) AS n_reference, count(*) FILTER (NOT is_reference) AS n_current
FROM cells
GROUP BY feature, value
