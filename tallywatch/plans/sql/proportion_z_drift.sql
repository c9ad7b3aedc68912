-- The two-proportion z test of the yes/no columns and the target.
WITH sides AS (
    SELECT true AS is_reference, * FROM train_contacts
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM current_contacts
), cells AS (
    SELECT is_reference, unnest(['credit_default', 'housing', 'loan', 'y']) AS column_name,
        unnest([credit_default, housing, loan, CASE y WHEN 1 THEN 'yes' WHEN 0 THEN 'no' END])
            AS value
    FROM sides
), counts AS (
    SELECT column_name,
        count(*) FILTER (is_reference AND value = 'yes') AS reference_hits,
        count(*) FILTER (is_reference AND value IN ('yes', 'no')) AS reference_size,
        count(*) FILTER (NOT is_reference AND value = 'yes') AS hits,
        count(*) FILTER (NOT is_reference AND value IN ('yes', 'no')) AS size
    FROM unnest(['credit_default', 'housing', 'loan', 'y']) AS names (column_name)
        LEFT JOIN cells USING (column_name)
    GROUP BY column_name
), tested AS (
    SELECT *, (hits + reference_hits) / nullif(size + reference_size, 0) AS pooled,
        CASE WHEN size = 0 OR reference_size = 0 THEN NULL
            WHEN pooled IN (0, 1) THEN 0
            ELSE (hits / size - reference_hits / reference_size)
                / sqrt(pooled * (1 - pooled) * (1 / size + 1 / reference_size))
        END AS z
    FROM counts
), judged AS (
    SELECT *, CASE WHEN z = 0 THEN 1 ELSE 1 - list_sum(list_transform(
        range(ceil(z * z)::BIGINT + 200),
        lambda k: exp((1 / 2 + k) * ln(z * z / 2) - z * z / 2 - lgamma(1 / 2 + k + 1))
    )) END AS p_value
    FROM tested
)
SELECT column_name, reference_size AS n_reference, size AS n_current,
    reference_hits / nullif(reference_size, 0) AS rate_reference,
    hits / nullif(size, 0) AS rate_current, z, p_value, coalesce(p_value < 0.05, false) AS drifted
FROM judged
