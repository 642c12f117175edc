-- Names announced two or more times and the time between first and last.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM (
        SELECT *, TRY(decode(value)) AS v FROM page_events
    )
), named AS (
    SELECT *, CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           ("timestamp" AT TIME ZONE 'UTC') AS event_time
    FROM parsed
)
SELECT image_name, count(*) AS events, min(event_time) AS first_time, max(event_time) AS last_time,
       epoch_us(max(event_time) - min(event_time)) / 1e6 AS spread_seconds
FROM named WHERE image_name IS NOT NULL GROUP BY image_name HAVING count(*) >= 2
