-- The class shares overall and in both sets of the stratified split.
WITH classes AS (
    SELECT y, count(*) AS size, sum(count(*)) OVER () AS n, (n + 4) // 5 AS n_test
    FROM train_contacts
    WHERE y IN (0, 1)
    GROUP BY y
), seats AS (
    SELECT y, size, n_test * size // n + (
        row_number() OVER (ORDER BY n_test * size % n DESC, y)
            <= n_test - sum(n_test * size // n) OVER ()
    )::INT AS held_out
    FROM classes
), sets AS (
    SELECT unnest(['all', 'test', 'train']) AS split_name, y,
        unnest([size, held_out, size - held_out])::BIGINT AS n_rows
    FROM seats
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share FROM sets WHERE n_rows > 0
