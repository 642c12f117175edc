-- The stream sink's rows: messages whose value is a JSON object, time as text.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM (
        SELECT *, TRY(decode(value)) AS v FROM page_events
    )
), named AS (
    SELECT *, CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           ("timestamp" AT TIME ZONE 'UTC') AS event_time
    FROM parsed
)
SELECT image_name, CAST(event_time AS VARCHAR) AS timestamp FROM named WHERE obj IS NOT NULL
