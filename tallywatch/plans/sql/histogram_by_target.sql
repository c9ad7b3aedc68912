-- Each numerical feature's histogram in both classes, on 50 shared bins.
WITH cells AS (
    SELECT y, feature, value::BIGINT AS value
    FROM train_contacts
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, balance, duration, campaign, pdays, previous))
    WHERE y IN (0, 1) AND value IS NOT NULL
), ranges AS (
    SELECT feature, min(value)::HUGEINT AS low, greatest(max(value) - low, 1) AS span
    FROM cells
    GROUP BY feature
), binned AS (
    SELECT feature, y, least(49, 50 * (value - low) // span) AS bin_no, count(*) AS size
    FROM cells JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT feature, y, bin_no::INT AS bin_no, (50 * low + bin_no * span) / 50 AS bin_low,
    (50 * low + (bin_no + 1) * span) / 50 AS bin_high, coalesce(size, 0) AS n_rows
FROM (SELECT *, unnest(range(50)) AS bin_no FROM (SELECT *, unnest([0, 1]) AS y FROM ranges))
    LEFT JOIN binned USING (feature, y, bin_no)
