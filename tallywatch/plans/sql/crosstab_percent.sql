-- Three cross-tabulations as row percentages, empty cells included.
WITH pairs (row_feature, column_feature, row_category, column_category) AS (
    SELECT 'job', 'education', job, education FROM train_contacts
    UNION ALL
    SELECT 'marital', 'education', marital, education FROM train_contacts
    UNION ALL
    SELECT 'poutcome', 'contact', poutcome, contact FROM train_contacts
), cells AS (
    SELECT *, count(*) AS size FROM pairs WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT row_feature, column_feature, row_category, column_category, coalesce(size, 0) AS n_rows,
    100 * n_rows / sum(size) OVER (PARTITION BY row_feature, row_category) AS row_pct
FROM (SELECT DISTINCT row_feature, column_feature, row_category FROM cells)
    NATURAL JOIN (SELECT DISTINCT row_feature, column_feature, column_category FROM cells)
    NATURAL LEFT JOIN cells
