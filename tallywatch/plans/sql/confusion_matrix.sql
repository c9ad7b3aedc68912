-- Each model's predictions by true and predicted class.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
)
SELECT model_id, actual AS y_true, called AS y_pred,
    count(*) FILTER (usable.y_true = actual AND usable.y_pred = called) AS n_rows
FROM usable, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, called)
GROUP BY model_id, actual, called
