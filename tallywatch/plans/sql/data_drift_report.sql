-- Each column's drift, by the test that suits it.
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
), observations AS (
    SELECT is_reference, feature,
        if(feature IN ['age', 'balance', 'duration', 'campaign', 'pdays', 'previous', 'y'],
            value, coalesce(value, 'missing')) AS value
    FROM cells
    UNION ALL
    SELECT NULL, column_name, NULL FROM (DESCRIBE train_contacts) WHERE column_name <> 'id'
), counts AS (
    SELECT feature, value,
        count(value) FILTER (is_reference) AS a, count(value) FILTER (NOT is_reference) AS b
    FROM observations
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS n, nullif(sum(b) OVER whole, 0) AS m,
        try_cast(value AS BIGINT) AS x,
        sum(a * x::DOUBLE) OVER whole / n AS mean,
        abs(sum(a) OVER upto / n - sum(b) OVER upto / m) AS gap,
        coalesce(lead(x::HUGEINT) OVER upto - x, 0) AS width
    FROM counts
    WINDOW whole AS (PARTITION BY feature),
        upto AS (PARTITION BY feature ORDER BY try_cast(value AS BIGINT))
), measured AS (
    SELECT feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        max(gap) AS ks, sum(gap * width) AS area,
        area / greatest(sqrt(sum(a * pow(x - mean, 2) / n)), 0.001) AS wasserstein,
        count(value) AS n_distinct, sum(if(a = 0, b, 0))::BIGINT AS n_unseen,
        sum(pow(a - n * (a + b) / (n + m), 2) / (n * (a + b) / (n + m))
            + pow(b - m * (a + b) / (n + m), 2) / (m * (a + b) / (n + m)))
            FILTER (a + b > 0) AS chi2,
        sqrt(abs(sum(a / n * if(a = 0, 0, log2(2 * a / n / (a / n + b / m)))
            + b / m * if(b = 0, 0, log2(2 * b / m / (a / n + b / m)))) / 2)) AS jensen_shannon
    FROM shares
    GROUP BY feature
), chosen AS (
    SELECT *, (SELECT count(*) > 1000 FROM sides WHERE is_reference) AS large,
        feature IN ['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']
            AND n_distinct > 5 AS continuous,
        ks * sqrt(n_reference * n_current / nullif(n_reference + n_current, 0)) AS t,
        n_distinct - 1 AS dof
    FROM measured
), scored AS (
    SELECT feature AS column_name, large,
        CASE WHEN large THEN if(continuous, 'wasserstein', 'jensen_shannon')
            WHEN continuous THEN 'ks' WHEN n_distinct <= 2 THEN 'z' ELSE 'chi2'
        END AS test_name,
        CASE WHEN large THEN if(continuous, wasserstein, jensen_shannon)
            WHEN if(continuous, t, chi2) = 0 THEN 1
            WHEN continuous THEN 2 * list_sum(list_transform(
                range(1, 5000), lambda k: pow(-1, k - 1) * exp(-2 * k * k * t * t)
            ))
            ELSE 1 - list_sum(list_transform(
                range(ceil(chi2)::BIGINT + 200),
                lambda k: exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1))
            ))
        END AS score
    FROM chosen
), report AS (
    SELECT column_name, test_name, score, if(large, 0.1, 0.05)::DOUBLE AS threshold,
        coalesce(if(large, score >= 0.1, score < 0.05), false) AS drifted
    FROM scored
)
SELECT * FROM report
