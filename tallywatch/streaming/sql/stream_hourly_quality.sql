-- Each hour's arrivals, redeliveries and worst null rate.
WITH cells AS (
    SELECT hour_start, feature, value
    FROM (SELECT hour_start, COLUMNS(* EXCLUDE (hour_start))::VARCHAR FROM (
        SELECT date_trunc('hour', received_at) AS hour_start,
            * EXCLUDE (id, batch_id, contacted_at, received_at, note, y)
        FROM current_contacts
    )) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (hour_start))))
), nulls AS (
    SELECT hour_start, feature, count(*) AS n_rows, count(*) - count(value) AS n_null
    FROM cells
    GROUP BY ALL
), firsts AS (
    SELECT date_trunc('hour', first_at) AS hour_start, count(*) AS n_first
    FROM (SELECT min(received_at) AS first_at FROM current_contacts GROUP BY id)
    GROUP BY ALL
)
SELECT hour_start, n_rows, n_rows - coalesce(n_first, 0) AS n_redelivered,
    max(n_null) / n_rows AS worst_null_rate,
    10 * max(n_null) > n_rows OR 20 * n_redelivered > n_rows AS alert
FROM nulls LEFT JOIN firsts USING (hour_start)
GROUP BY hour_start, n_rows, n_first
