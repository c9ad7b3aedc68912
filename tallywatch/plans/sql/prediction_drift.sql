-- How far each model's scores of the last 7 days lie from those of the 30 before.
WITH aged AS (
    SELECT *, max(scored_at::DATE) OVER () - scored_at::DATE AS days_old FROM predictions
), observations AS (
    SELECT model_id, days_old >= 7 AS is_reference, y_pred_proba AS value
    FROM aged
    WHERE days_old < 37 AND y_pred_proba BETWEEN 0 AND 1
), counts AS (
    SELECT model_id, value,
        count(value) FILTER (is_reference) AS a, count(value) FILTER (NOT is_reference) AS b
    FROM observations
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS n, nullif(sum(b) OVER whole, 0) AS m,
        value AS x,
        sum(a * x::DOUBLE) OVER whole / n AS mean,
        abs(sum(a) OVER upto / n - sum(b) OVER upto / m) AS gap,
        coalesce(lead(x) OVER upto - x, 0) AS width
    FROM counts
    WINDOW whole AS (PARTITION BY model_id),
        upto AS (PARTITION BY model_id ORDER BY value)
), measured AS (
    SELECT model_id, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
        max(gap) AS ks, sum(gap * width) AS area,
        area / greatest(sqrt(sum(a * pow(x - mean, 2) / n)), 0.001) AS wasserstein
    FROM shares
    GROUP BY model_id
)
SELECT model_id, n_reference, n_current, ks AS ks_statistic, wasserstein AS normed_distance,
    coalesce(wasserstein >= 0.1, false) AS drifted
FROM measured
