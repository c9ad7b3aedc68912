-- Each numerical feature's kernel density in each class, at 200 points.
WITH cells AS (
    SELECT y, feature, value::BIGINT AS value
    FROM train_contacts
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
    WHERE y IN (0, 1) AND value IS NOT NULL
), curves AS (
    SELECT feature, y, min(value)::HUGEINT AS low, max(value) - low AS span,
        stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM cells
    GROUP BY feature, y
    HAVING span > 0
), grid AS (
    SELECT feature, y, point_no::INT AS point_no, low + point_no * span / 199 AS x, bandwidth
    FROM curves, range(200) AS points (point_no)
)
SELECT grid.*,
    avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM grid JOIN cells USING (feature, y)
GROUP BY ALL
