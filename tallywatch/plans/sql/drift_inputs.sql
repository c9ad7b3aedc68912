-- The common columns of the reference and the feed, with text as shared codes.
WITH sides AS (
    SELECT true AS is_reference, * FROM train_contacts
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM current_contacts
)
SELECT if(is_reference, 'reference', 'current') AS side,
    * EXCLUDE (is_reference, batch_id, contacted_at, received_at, note) REPLACE (
        dense_rank() OVER (ORDER BY coalesce(job, 'missing')) - 1 AS job,
        dense_rank() OVER (ORDER BY coalesce(marital, 'missing')) - 1 AS marital,
        dense_rank() OVER (ORDER BY coalesce(education, 'missing')) - 1 AS education,
        dense_rank() OVER (ORDER BY coalesce(credit_default, 'missing')) - 1 AS credit_default,
        dense_rank() OVER (ORDER BY coalesce(housing, 'missing')) - 1 AS housing,
        dense_rank() OVER (ORDER BY coalesce(loan, 'missing')) - 1 AS loan,
        dense_rank() OVER (ORDER BY coalesce(contact, 'missing')) - 1 AS contact,
        dense_rank() OVER (ORDER BY coalesce(contact_month, 'missing')) - 1 AS contact_month,
        dense_rank() OVER (ORDER BY coalesce(poutcome, 'missing')) - 1 AS poutcome
    )
FROM sides
