-- Each challenger's gains over the champion on the contacts both scored.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), latest AS (
    SELECT DISTINCT ON (id, model_id) * FROM usable ORDER BY id, model_id, scored_at DESC
), champion AS (
    SELECT * FROM latest
    WHERE model_id = (SELECT max(model_id) FROM model_versions WHERE stage = 'champion')
), contests AS (
    SELECT latest.model_id, true AS is_new, latest.score, latest.y_true, latest.y_pred
    FROM latest JOIN champion USING (id)
    UNION ALL
    SELECT latest.model_id, false, champion.score, champion.y_true, champion.y_pred
    FROM latest JOIN champion USING (id)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, is_new ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, is_new, score) - 1) / 2 AS midrank,
        avg(y_true) OVER (PARTITION BY model_id, is_new ORDER BY score DESC) AS precision_at
    FROM contests
), metrics AS (
    SELECT model_id, is_new, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
        avg((y_pred = y_true)::INT) AS accuracy,
        (sum(midrank * y_true) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
        avg(precision_at) FILTER (y_true = 1) AS average_precision
    FROM ranked
    GROUP BY model_id, is_new
), gains AS (
    SELECT model_id, new.n_rows, new.accuracy - old.accuracy AS accuracy_gain,
        new.roc_auc - old.roc_auc AS auc_gain,
        new.average_precision - old.average_precision AS ap_gain
    FROM metrics AS new JOIN metrics AS old USING (model_id)
    WHERE new.is_new AND NOT old.is_new
)
SELECT model_id, coalesce(n_rows, 0) AS n_common, accuracy_gain, auc_gain, ap_gain,
    coalesce(round(accuracy_gain, 12) >= 0.02 AND round(auc_gain, 12) >= 0.01
        AND round(ap_gain, 12) >= -0.05, false) AS promote
FROM model_versions LEFT JOIN gains USING (model_id)
WHERE stage = 'challenger'
