-- Each model's mean precision at its positive rows.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), ranked AS (
    SELECT *, avg(y_true) OVER (PARTITION BY model_id ORDER BY score DESC) AS precision_at
    FROM usable
)
SELECT model_id, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
    avg(precision_at) FILTER (y_true = 1) AS average_precision
FROM ranked
GROUP BY model_id
