-- The training features and many_no as non-null text.
WITH enriched AS (
    SELECT *, [0, 3, 7, 21][
        1 + len(list_filter([credit_default, housing, loan], lambda flag: flag = 'no'))
    ] AS many_no
    FROM train_contacts
)
SELECT id, coalesce(COLUMNS(* EXCLUDE (id, y))::VARCHAR, 'missing') FROM enriched
