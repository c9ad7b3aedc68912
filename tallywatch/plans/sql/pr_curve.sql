-- Every point of each model's precision-recall curve.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), steps AS (
    SELECT model_id, score AS threshold, row_number() OVER downward AS point_no,
        sum(sum(y_true)) OVER downward AS tp, sum(sum(1 - y_true)) OVER downward AS fp
    FROM usable
    GROUP BY model_id, score
    WINDOW downward AS (PARTITION BY model_id ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT model_id, NULL, 0, 0, 0 FROM usable
)
SELECT model_id, point_no, threshold, (tp + fp)::BIGINT AS n_flagged,
    if(point_no = 0, 1, tp / (tp + fp)) AS precision_at,
    if(point_no = 0, 0, tp / nullif(max(tp) OVER (PARTITION BY model_id), 0)) AS recall_at
FROM steps
