-- The box plot of age in each class, for the six most frequent jobs.
WITH top_jobs AS (
    SELECT job FROM train_contacts WHERE job IS NOT NULL
    GROUP BY job ORDER BY count(*) DESC, job LIMIT 6
), cells AS (
    SELECT job, y, age::BIGINT AS value
    FROM train_contacts JOIN top_jobs USING (job)
    WHERE y IN (0, 1) AND age IS NOT NULL
), quartiles AS (
    SELECT job, y, count(*) AS n_values, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells JOIN quartiles USING (job, y)
)
SELECT job, y, n_values, q1, q2, q3, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
