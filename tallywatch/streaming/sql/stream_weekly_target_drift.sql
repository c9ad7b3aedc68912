-- The target rate of each sliding week, tested against the reference's.
WITH reference AS (
    SELECT count(*) FILTER (y = 1) AS reference_hits,
        count(*) FILTER (y IN (0, 1)) AS reference_size
    FROM train_contacts
), weeks AS (
    SELECT (contacted_at::DATE - back::INT)::TIMESTAMP AS window_start,
        count(*) FILTER (y = 1) AS hits, count(*) AS size
    FROM current_contacts, range(7) AS days (back)
    WHERE contacted_at IS NOT NULL AND y IN (0, 1)
    GROUP BY ALL
), tested AS (
    SELECT *, (hits + reference_hits) / nullif(size + reference_size, 0) AS pooled,
        CASE WHEN size = 0 OR reference_size = 0 THEN NULL
            WHEN pooled IN (0, 1) THEN 0
            ELSE (hits / size - reference_hits / reference_size)
                / sqrt(pooled * (1 - pooled) * (1 / size + 1 / reference_size))
        END AS z
    FROM weeks, reference
), judged AS (
    SELECT *, CASE WHEN z = 0 THEN 1 ELSE 1 - list_sum(list_transform(
        range(ceil(z * z)::BIGINT + 200),
        lambda k: exp((1 / 2 + k) * ln(z * z / 2) - z * z / 2 - lgamma(1 / 2 + k + 1))
    )) END AS p_value
    FROM tested
)
SELECT window_start, size AS n_labelled, hits / size AS positive_rate, z,
    coalesce(p_value < 0.05, false) AS drifted
FROM judged
