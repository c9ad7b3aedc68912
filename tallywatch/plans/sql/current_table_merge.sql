-- Each contact's latest delivery, with its latest reported label.
WITH labels AS (
    SELECT DISTINCT ON (id) id, y FROM outcomes WHERE y IN (0, 1)
    ORDER BY id, reported_at DESC, y DESC
), latest AS (
    SELECT DISTINCT ON (id) * FROM current_contacts ORDER BY id, received_at DESC
)
SELECT latest.* EXCLUDE (contacted_at, note, y), coalesce(labels.y, latest.y) AS y
FROM latest LEFT JOIN labels USING (id)
