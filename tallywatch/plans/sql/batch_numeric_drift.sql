-- Each batch's numerical drift against the whole reference.
WITH feed AS (
    SELECT *
    FROM current_contacts
), sides AS (
    SELECT true AS is_reference, * FROM train_contacts, (SELECT DISTINCT batch_id FROM feed)
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM feed
), observations AS (
    SELECT batch_id, is_reference, feature, value::BIGINT AS value
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
), counts AS (
    SELECT batch_id, feature, value,
        count(value) FILTER (is_reference) AS a, count(value) FILTER (NOT is_reference) AS b
    FROM observations
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS n, nullif(sum(b) OVER whole, 0) AS m,
        value AS x,
        sum(a * x::DOUBLE) OVER whole / n AS mean,
        abs(sum(a) OVER upto / n - sum(b) OVER upto / m) AS gap,
        coalesce(lead(x::HUGEINT) OVER upto - x, 0) AS width
    FROM counts
    WINDOW whole AS (PARTITION BY batch_id, feature),
        upto AS (PARTITION BY batch_id, feature ORDER BY value)
), measured AS (
    SELECT batch_id, feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        max(gap) AS ks, sum(gap * width) AS area,
        area / greatest(sqrt(sum(a * pow(x - mean, 2) / n)), 0.001) AS wasserstein
    FROM shares
    GROUP BY batch_id, feature
)
SELECT batch_id, feature, n_current AS n_values, ks AS ks_statistic, wasserstein AS normed_distance,
    coalesce(wasserstein >= 0.1, false) AS drifted
FROM measured
