-- Each model's predictions by their contact's latest label.
WITH labels AS (
    SELECT DISTINCT ON (id) id, y FROM outcomes WHERE y IN (0, 1)
    ORDER BY id, reported_at DESC, y DESC
)
SELECT model_id,
    count(*) FILTER (y = 0 AND y_pred_proba <= 0.5) AS tn,
    count(*) FILTER (y = 0 AND y_pred_proba > 0.5) AS fp,
    count(*) FILTER (y = 1 AND y_pred_proba <= 0.5) AS fn,
    count(*) FILTER (y = 1 AND y_pred_proba > 0.5) AS tp,
    count(*) FILTER (y IS NULL) AS n_waiting
FROM predictions LEFT JOIN labels USING (id)
WHERE y_pred_proba BETWEEN 0 AND 1
GROUP BY model_id
