-- The 7-day against 30-day distances as they stood on each date.
WITH dates AS (
    SELECT DISTINCT contacted_at::DATE AS check_date
    FROM current_contacts
    WHERE contacted_at IS NOT NULL
), sides AS (
    SELECT check_date, contacted_at::DATE <= check_date - 7 AS is_reference, current_contacts.*
    FROM dates JOIN current_contacts ON contacted_at::DATE BETWEEN check_date - 36 AND check_date
), observations AS (
    SELECT check_date, is_reference, feature, value::VARCHAR AS value
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
    UNION ALL
    SELECT check_date, is_reference, feature, coalesce(value, 'missing') AS value
    FROM (SELECT check_date, is_reference,
        COLUMNS(* EXCLUDE (check_date, is_reference))::VARCHAR FROM (
        SELECT check_date, is_reference,
            job, marital, education, credit_default, housing, loan, contact,
            contact_day, contact_month, poutcome
        FROM sides
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (check_date, is_reference))))
), counts AS (
    SELECT check_date, feature, value,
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
    WINDOW whole AS (PARTITION BY check_date, feature),
        upto AS (PARTITION BY check_date, feature ORDER BY try_cast(value AS BIGINT))
), measured AS (
    SELECT check_date, feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        max(gap) AS ks, sum(gap * width) AS area,
        area / greatest(sqrt(sum(a * pow(x - mean, 2) / n)), 0.001) AS wasserstein,
        count(value) AS n_distinct, sum(if(a = 0, b, 0))::BIGINT AS n_unseen,
        sum(pow(a - n * (a + b) / (n + m), 2) / (n * (a + b) / (n + m))
            + pow(b - m * (a + b) / (n + m), 2) / (m * (a + b) / (n + m)))
            FILTER (a + b > 0) AS chi2,
        sqrt(abs(sum(a / n * if(a = 0, 0, log2(2 * a / n / (a / n + b / m)))
            + b / m * if(b = 0, 0, log2(2 * b / m / (a / n + b / m)))) / 2)) AS jensen_shannon
    FROM shares
    GROUP BY check_date, feature
)
SELECT check_date, feature, n_reference, n_current,
    if(feature IN ['age', 'balance', 'duration', 'campaign', 'pdays', 'previous'],
        wasserstein, jensen_shannon) AS distance,
    coalesce(distance >= 0.1, false) AS drifted
FROM measured
