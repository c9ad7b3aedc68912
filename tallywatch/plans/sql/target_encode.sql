-- The unlabelled contacts, encoded by each category's smoothed target rate in training.
WITH training AS (
    SELECT y, feature, value
    FROM (SELECT y, COLUMNS(* EXCLUDE (y))::VARCHAR FROM (
        SELECT y, * EXCLUDE (id, y)
        FROM train_contacts WHERE y IN (0, 1)
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (y))))
), categories AS (
    SELECT feature, value, sum(y) AS positives, count(*) AS size FROM training GROUP BY ALL
), cells AS (
    SELECT id, feature, value
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM (
        SELECT id, * EXCLUDE (id)
        FROM test_contacts
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
), encoded AS (
    SELECT id, cells.feature || '_enc' AS name,
        (coalesce(positives, 0) + (SELECT avg(y) FROM training)) / (coalesce(size, 0) + 1) AS rate
    FROM cells LEFT JOIN categories
        ON cells.feature = categories.feature AND cells.value IS NOT DISTINCT FROM categories.value
)
SELECT * FROM encoded PIVOT (max(rate) FOR name IN (
    'age_enc', 'job_enc', 'marital_enc', 'education_enc', 'credit_default_enc', 'balance_enc',
    'housing_enc', 'loan_enc', 'contact_enc', 'contact_day_enc', 'contact_month_enc',
    'duration_enc', 'campaign_enc', 'pdays_enc', 'previous_enc', 'poutcome_enc'
))
