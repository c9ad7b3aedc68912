-- The mean of the models' latest probabilities for each contact.
WITH latest AS (
    SELECT DISTINCT ON (id, model_id) id, y_pred_proba
    FROM predictions
    WHERE y_pred_proba BETWEEN 0 AND 1
    ORDER BY id, model_id, scored_at DESC
)
SELECT id, count(*) AS n_models, avg(y_pred_proba) AS probability FROM latest GROUP BY id
