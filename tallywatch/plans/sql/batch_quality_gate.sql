-- Each batch's duplicate rate and emptiest feature, against their limits.
WITH cells AS (
    SELECT batch_id, feature, value
    FROM (SELECT batch_id, COLUMNS(* EXCLUDE (batch_id))::VARCHAR FROM (
        SELECT batch_id, * EXCLUDE (id, batch_id, contacted_at, received_at, note, y)
        FROM current_contacts
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (batch_id))))
), worst AS (
    SELECT batch_id, feature, count(*) AS n_rows, count(*) - count(value) AS n_null
    FROM cells
    GROUP BY batch_id, feature
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY n_null DESC, feature) = 1
), records AS (
    SELECT batch_id, count(*) AS n_records
    FROM (SELECT DISTINCT * EXCLUDE (id, contacted_at, received_at, note) FROM current_contacts)
    GROUP BY batch_id
)
SELECT batch_id, n_rows, (n_rows - n_records) / n_rows AS duplicate_rate, feature AS worst_feature,
    n_null / n_rows AS worst_null_rate,
    10 * n_null <= n_rows AND 20 * (n_rows - n_records) <= n_rows AS passed
FROM worst JOIN records USING (batch_id)
