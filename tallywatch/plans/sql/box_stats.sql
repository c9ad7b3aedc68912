-- The box plot of each numerical feature in each class.
WITH cells AS (
    SELECT y, feature, value::BIGINT AS value
    FROM train_contacts
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
    WHERE y IN (0, 1) AND value IS NOT NULL
), quartiles AS (
    SELECT feature, y, count(*) AS n_values, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells JOIN quartiles USING (feature, y)
)
SELECT feature, y, n_values, q1, q2, q3, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
