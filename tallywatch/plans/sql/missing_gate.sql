-- The nulls of every feature and target, against the 10% limit.
WITH nulls AS (
    SELECT 'train_contacts' AS table_name, column_name, n_rows, n_rows - n_values AS n_null
    FROM (
        SELECT count(*) AS n_rows,
            count(COLUMNS(* EXCLUDE (id)))
        FROM train_contacts
    ) UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'test_contacts' AS table_name, column_name, n_rows, n_rows - n_values AS n_null
    FROM (
        SELECT count(*) AS n_rows,
            count(COLUMNS(* EXCLUDE (id)))
        FROM test_contacts
    ) UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'current_contacts' AS table_name, column_name, n_rows, n_rows - n_values AS n_null
    FROM (
        SELECT count(*) AS n_rows,
            count(COLUMNS(* EXCLUDE (id, batch_id, contacted_at, received_at, note)))
        FROM current_contacts
    ) UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT *, n_null / nullif(n_rows, 0) AS null_rate, n_rows > 0 AND 10 * n_null <= n_rows AS passed
FROM nulls
