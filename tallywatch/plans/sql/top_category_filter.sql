-- The training rows with one of the ten most frequent jobs.
WITH top_jobs AS (
    SELECT job FROM train_contacts WHERE job IS NOT NULL
    GROUP BY job ORDER BY count(*) DESC, job LIMIT 10
)
SELECT train_contacts.* FROM train_contacts JOIN top_jobs USING (job)
