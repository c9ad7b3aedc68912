-- Each model's daily accuracy and ROC-AUC.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), dated AS (
    SELECT *, scored_at::DATE AS score_date FROM usable
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, score_date ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, score_date, score) - 1) / 2 AS midrank,
        avg(y_true) OVER (PARTITION BY model_id, score_date ORDER BY score DESC) AS precision_at
    FROM dated
), metrics AS (
    SELECT model_id, score_date, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
        avg((y_pred = y_true)::INT) AS accuracy,
        (sum(midrank * y_true) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
        avg(precision_at) FILTER (y_true = 1) AS average_precision
    FROM ranked
    GROUP BY model_id, score_date
)
SELECT model_id, score_date, n_rows, accuracy, roc_auc,
    accuracy < 0.75 OR coalesce(roc_auc < 0.75, false) AS alert
FROM metrics
