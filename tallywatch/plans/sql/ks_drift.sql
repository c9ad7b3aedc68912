-- The two-sample Kolmogorov-Smirnov test of each numerical feature.
WITH sides AS (
    SELECT true AS is_reference, * FROM train_contacts
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM current_contacts
), observations AS (
    SELECT is_reference, feature, value::BIGINT AS value
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
    UNION ALL
    SELECT NULL, unnest(['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']), NULL
), counts AS (
    SELECT feature, value,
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
    WINDOW whole AS (PARTITION BY feature),
        upto AS (PARTITION BY feature ORDER BY value)
), measured AS (
    SELECT feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        max(gap) AS ks, sum(gap * width) AS area,
        area / greatest(sqrt(sum(a * pow(x - mean, 2) / n)), 0.001) AS wasserstein
    FROM shares
    GROUP BY feature
), scaled AS (
    SELECT *, ks * sqrt(n_reference * n_current / nullif(n_reference + n_current, 0)) AS t
    FROM measured
), tested AS (
    SELECT feature, n_reference, n_current, ks AS statistic,
        CASE WHEN t = 0 THEN 1 ELSE 2 * list_sum(list_transform(
            range(1, 5000), lambda k: pow(-1, k - 1) * exp(-2 * k * k * t * t)
        )) END AS p_value
    FROM scaled
)
SELECT *, coalesce(p_value < 0.05, false) AS drifted FROM tested
