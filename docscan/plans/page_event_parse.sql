-- Every message with its image name, event time and whether the name is usable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM (
        SELECT *, TRY(decode(value)) AS v FROM page_events
    )
), named AS (
    SELECT *, CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           ("timestamp" AT TIME ZONE 'UTC') AS event_time
    FROM parsed
)
SELECT "partition", "offset", image_name, event_time,
       coalesce(image_name IS NOT NULL AND image_name <> '' AND strpos(image_name, '..') = 0, false) AS valid
FROM named
