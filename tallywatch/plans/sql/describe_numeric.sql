-- Moments, range and quartiles of each numerical training feature.
WITH cells AS (
    SELECT feature, value::BIGINT AS value
    FROM train_contacts
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
)
SELECT feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
    CASE WHEN n_values >= 3 THEN if(std_value = 0, 0, skewness(value)) END AS skew,
    CASE WHEN n_values >= 4 THEN if(std_value = 0, 0, kurtosis(value)) END AS excess_kurtosis
FROM unnest(['age', 'balance', 'duration', 'campaign', 'pdays', 'previous'])
    AS features (feature) LEFT JOIN cells USING (feature)
GROUP BY feature
