-- Each batch's categorical drift against the whole reference.
WITH feed AS (
    SELECT *
    FROM current_contacts
), sides AS (
    SELECT true AS is_reference, * FROM train_contacts, (SELECT DISTINCT batch_id FROM feed)
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM feed
), observations AS (
    SELECT batch_id, is_reference, feature, coalesce(value, 'missing') AS value
    FROM (SELECT batch_id, is_reference,
        COLUMNS(* EXCLUDE (batch_id, is_reference))::VARCHAR FROM (
        SELECT batch_id, is_reference,
            job, marital, education, credit_default, housing, loan, contact,
            contact_day, contact_month, poutcome
        FROM sides
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (batch_id, is_reference))))
), counts AS (
    SELECT batch_id, feature, value,
        count(value) FILTER (is_reference) AS a, count(value) FILTER (NOT is_reference) AS b
    FROM observations
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS n, nullif(sum(b) OVER whole, 0) AS m
    FROM counts
    WINDOW whole AS (PARTITION BY batch_id, feature)
), measured AS (
    SELECT batch_id, feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        count(value) AS n_distinct, sum(if(a = 0, b, 0))::BIGINT AS n_unseen,
        sum(pow(a - n * (a + b) / (n + m), 2) / (n * (a + b) / (n + m))
            + pow(b - m * (a + b) / (n + m), 2) / (m * (a + b) / (n + m)))
            FILTER (a + b > 0) AS chi2,
        sqrt(abs(sum(a / n * if(a = 0, 0, log2(2 * a / n / (a / n + b / m)))
            + b / m * if(b = 0, 0, log2(2 * b / m / (a / n + b / m)))) / 2)) AS jensen_shannon
    FROM shares
    GROUP BY batch_id, feature
)
SELECT batch_id, feature, n_current AS n_rows, n_unseen, jensen_shannon AS distance,
    coalesce(jensen_shannon >= 0.1, false) AS drifted
FROM measured
