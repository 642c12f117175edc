-- Announced names that resolve to no file under the scan root.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM (
        SELECT *, TRY(decode(value)) AS v FROM page_events
    )
), named AS (
    SELECT *, CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           ("timestamp" AT TIME ZONE 'UTC') AS event_time
    FROM parsed
)
SELECT image_name, count(*) AS events, min(event_time) AS first_time, max(event_time) AS last_time
FROM named n
WHERE image_name IS NOT NULL
  AND (strpos(image_name, '..') > 0 OR NOT EXISTS (SELECT 1 FROM page_files f WHERE f.path = 'file:/srv/scans/' || n.image_name))
GROUP BY image_name
