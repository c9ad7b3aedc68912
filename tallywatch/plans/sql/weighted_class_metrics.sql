-- Each model's precision, recall and F1, weighted by class size.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), classes AS (
    SELECT model_id, class,
        count(*) FILTER (y_true = class) AS actual,
        count(*) FILTER (y_pred = class) AS called,
        count(*) FILTER (y_true = class AND y_pred = class) AS correct,
        coalesce(correct / nullif(called, 0), 0) AS class_precision,
        coalesce(correct / nullif(actual, 0), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0)
            AS class_f1
    FROM usable, (VALUES (0), (1)) AS labels (class)
    GROUP BY model_id, class
)
SELECT model_id, sum(actual)::BIGINT AS n_rows,
    sum(actual * class_precision) / n_rows AS weighted_precision,
    sum(actual * class_recall) / n_rows AS weighted_recall,
    sum(actual * class_f1) / n_rows AS weighted_f1
FROM classes
GROUP BY model_id
