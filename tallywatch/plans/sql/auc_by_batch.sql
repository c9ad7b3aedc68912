-- Each model's ROC-AUC in each batch, with their mean and deviation.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), delivered AS (
    SELECT * FROM usable JOIN (SELECT DISTINCT id, batch_id FROM current_contacts) USING (id)
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, batch_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, batch_id, score) - 1) / 2 AS midrank,
        avg(y_true) OVER (PARTITION BY model_id, batch_id ORDER BY score DESC) AS precision_at
    FROM delivered
), metrics AS (
    SELECT model_id, batch_id, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
        avg((y_pred = y_true)::INT) AS accuracy,
        (sum(midrank * y_true) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
        avg(precision_at) FILTER (y_true = 1) AS average_precision
    FROM ranked
    GROUP BY model_id, batch_id
)
SELECT model_id, batch_id, n_rows, roc_auc, avg(roc_auc) OVER (PARTITION BY model_id) AS mean_auc,
    stddev_pop(roc_auc) OVER (PARTITION BY model_id) AS std_auc
FROM metrics
