-- The training rows and their target rate by many_no.
WITH enriched AS (
    SELECT *, [0, 3, 7, 21][
        1 + len(list_filter([credit_default, housing, loan], lambda flag: flag = 'no'))
    ] AS many_no
    FROM train_contacts
)
SELECT many_no, count(*) AS n_rows, avg(y) FILTER (y IN (0, 1)) AS positive_rate
FROM enriched
GROUP BY many_no
