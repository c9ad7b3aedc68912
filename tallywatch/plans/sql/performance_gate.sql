-- Every registered model against the minimum ROC-AUC and accuracy.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS midrank,
        avg(y_true) OVER (PARTITION BY model_id ORDER BY score DESC) AS precision_at
    FROM usable
), metrics AS (
    SELECT model_id, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
        avg((y_pred = y_true)::INT) AS accuracy,
        (sum(midrank * y_true) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
        avg(precision_at) FILTER (y_true = 1) AS average_precision
    FROM ranked
    GROUP BY model_id
)
SELECT model_id, stage, coalesce(n_rows, 0) AS n_rows, roc_auc, accuracy,
    coalesce(roc_auc >= 0.80, false) AS roc_auc_pass,
    coalesce(accuracy >= 0.75, false) AS accuracy_pass, roc_auc_pass AND accuracy_pass AS passed
FROM model_versions LEFT JOIN metrics USING (model_id)
