-- Each contact table's duplicate records, against the 5% limit.
WITH duplicates AS (
    SELECT 'train_contacts' AS table_name, (SELECT count(*) FROM train_contacts) AS n_rows,
        count(*) AS n_records
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM train_contacts)
    UNION ALL
    SELECT 'test_contacts' AS table_name, (SELECT count(*) FROM test_contacts) AS n_rows,
        count(*) AS n_records
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM test_contacts)
    UNION ALL
    SELECT 'current_contacts' AS table_name, (SELECT count(*) FROM current_contacts) AS n_rows,
        count(*) AS n_records
    FROM (SELECT DISTINCT * EXCLUDE (id, batch_id, contacted_at, received_at, note)
        FROM current_contacts)
)
SELECT table_name, n_rows, n_rows - n_records AS n_duplicates,
    n_duplicates / nullif(n_rows, 0) AS duplicate_rate,
    n_rows > 0 AND 20 * n_duplicates <= n_rows AS passed
FROM duplicates
