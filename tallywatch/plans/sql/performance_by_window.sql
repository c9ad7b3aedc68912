-- Each model's last 7 days against the 30 days before.
WITH usable AS (
    SELECT *, y_pred_proba AS score, (y_pred_proba > 0.5)::INT AS y_pred
    FROM predictions
    WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1
), aged AS (
    SELECT *, (SELECT max(scored_at)::DATE FROM predictions) - scored_at::DATE AS days_old
    FROM usable
), recent AS (
    SELECT *, if(days_old < 7, 'current', 'reference') AS window_name FROM aged WHERE days_old < 37
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, window_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, window_name, score) - 1) / 2 AS midrank,
        avg(y_true) OVER (PARTITION BY model_id, window_name ORDER BY score DESC) AS precision_at
    FROM recent
), metrics AS (
    SELECT model_id, window_name, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
        avg((y_pred = y_true)::INT) AS accuracy,
        (sum(midrank * y_true) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
        avg(precision_at) FILTER (y_true = 1) AS average_precision
    FROM ranked
    GROUP BY model_id, window_name
), classes AS (
    SELECT model_id, window_name, class,
        count(*) FILTER (y_true = class) AS actual,
        count(*) FILTER (y_pred = class) AS called,
        count(*) FILTER (y_true = class AND y_pred = class) AS correct,
        coalesce(correct / nullif(called, 0), 0) AS class_precision,
        coalesce(correct / nullif(actual, 0), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0)
            AS class_f1
    FROM recent, (VALUES (0), (1)) AS labels (class)
    GROUP BY model_id, window_name, class
)
SELECT model_id, window_name, n_rows, accuracy, sum(actual * class_f1) / sum(actual) AS weighted_f1,
    roc_auc, average_precision, accuracy < 0.75 OR coalesce(roc_auc < 0.75, false) AS alert
FROM metrics JOIN classes USING (model_id, window_name)
GROUP BY ALL
