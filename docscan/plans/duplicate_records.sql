-- Record ids held more than once; identical when all their rows are equal (nulls equal nulls).
WITH counted AS (
    SELECT record_id, count(*) AS copies FROM records GROUP BY record_id HAVING count(*) >= 2
), distinct_rows AS (
    SELECT DISTINCT * FROM records
)
SELECT c.record_id, c.copies, count(*) = 1 AS identical
FROM counted c JOIN distinct_rows d USING (record_id)
GROUP BY c.record_id, c.copies
