-- The ten most frequent categories of each text feature.
WITH cells AS (
    SELECT feature, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT job, marital, education, credit_default, housing, loan, contact,
            contact_month, poutcome
        FROM train_contacts
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)
SELECT feature,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value)::INT AS place,
    value AS category, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM train_contacts) AS pct_of_rows
FROM cells
WHERE value IS NOT NULL
GROUP BY feature, value
QUALIFY place <= 10
