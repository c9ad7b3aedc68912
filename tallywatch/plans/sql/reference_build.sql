-- The unlabelled contacts, paired with their latest labels.
WITH labels AS (
    SELECT DISTINCT ON (id) id, y FROM outcomes WHERE y IN (0, 1)
    ORDER BY id, reported_at DESC, y DESC
)
SELECT * FROM test_contacts JOIN labels USING (id)
