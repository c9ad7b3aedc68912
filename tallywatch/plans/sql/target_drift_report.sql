-- Each batch's target rate, tested against the reference's.
WITH reference AS (
    SELECT count(*) FILTER (y = 1) AS reference_hits,
        count(*) FILTER (y IN (0, 1)) AS reference_size
    FROM train_contacts
), batches AS (
    SELECT batch_id, count(*) FILTER (y = 1) AS hits, count(*) FILTER (y IN (0, 1)) AS size
    FROM current_contacts
    GROUP BY batch_id
), tested AS (
    SELECT *, (hits + reference_hits) / nullif(size + reference_size, 0) AS pooled,
        CASE WHEN size = 0 OR reference_size = 0 THEN NULL
            WHEN pooled IN (0, 1) THEN 0
            ELSE (hits / size - reference_hits / reference_size)
                / sqrt(pooled * (1 - pooled) * (1 / size + 1 / reference_size))
        END AS z
    FROM batches, reference
), judged AS (
    SELECT *, CASE WHEN z = 0 THEN 1 ELSE 1 - list_sum(list_transform(
        range(ceil(z * z)::BIGINT + 200),
        lambda k: exp((1 / 2 + k) * ln(z * z / 2) - z * z / 2 - lgamma(1 / 2 + k + 1))
    )) END AS p_value
    FROM tested
)
SELECT batch_id, size AS n_labelled, hits / nullif(size, 0) AS positive_rate, z, p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM judged
