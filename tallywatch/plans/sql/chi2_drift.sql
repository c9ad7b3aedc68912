-- The chi-square test of homogeneity of each categorical feature.
WITH sides AS (
    SELECT true AS is_reference, * FROM train_contacts
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM current_contacts
), observations AS (
    SELECT is_reference, feature, coalesce(value, 'missing') AS value
    FROM (SELECT is_reference, COLUMNS(* EXCLUDE (is_reference))::VARCHAR FROM (
        SELECT is_reference, job, marital, education, credit_default, housing, loan, contact,
            contact_day, contact_month, poutcome
        FROM sides
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_reference))))
    UNION ALL
    SELECT NULL, unnest([
        'job', 'marital', 'education', 'credit_default', 'housing', 'loan', 'contact',
        'contact_day', 'contact_month', 'poutcome'
    ]), NULL
), counts AS (
    SELECT feature, value,
        count(value) FILTER (is_reference) AS a, count(value) FILTER (NOT is_reference) AS b
    FROM observations
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS n, nullif(sum(b) OVER whole, 0) AS m
    FROM counts
    WINDOW whole AS (PARTITION BY feature)
), measured AS (
    SELECT feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        count(value) AS n_distinct, sum(if(a = 0, b, 0))::BIGINT AS n_unseen,
        sum(pow(a - n * (a + b) / (n + m), 2) / (n * (a + b) / (n + m))
            + pow(b - m * (a + b) / (n + m), 2) / (m * (a + b) / (n + m)))
            FILTER (a + b > 0) AS chi2,
        sqrt(abs(sum(a / n * if(a = 0, 0, log2(2 * a / n / (a / n + b / m)))
            + b / m * if(b = 0, 0, log2(2 * b / m / (a / n + b / m)))) / 2)) AS jensen_shannon
    FROM shares
    GROUP BY feature
), tested AS (
    SELECT feature, chi2 AS statistic, dof, CASE WHEN chi2 = 0 THEN 1
    ELSE 1 - list_sum(list_transform(
        range(ceil(chi2)::BIGINT + 200),
        lambda k: exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1))
    )) END AS p_value
    FROM (SELECT *, if(chi2 IS NULL, NULL, n_distinct - 1) AS dof FROM measured)
)
SELECT *, coalesce(p_value < 0.05, false) AS drifted FROM tested
