-- Messages earlier than some message before them in the same partition.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM (
        SELECT *, TRY(decode(value)) AS v FROM page_events
    )
), named AS (
    SELECT *, CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           ("timestamp" AT TIME ZONE 'UTC') AS event_time
    FROM parsed
), prior AS (
    SELECT *, max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM named
)
SELECT "partition", "offset", event_time, epoch_us(prior_max - event_time) / 1e6 AS lag_seconds, image_name
FROM prior WHERE event_time < prior_max
