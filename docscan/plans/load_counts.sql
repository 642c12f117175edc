-- Files, lines, unreadable lines and loaded images of one load.
WITH parsed AS (
    SELECT file, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
    FROM ocr_output
), fields AS (
    SELECT file, line, obj IS NULL AS corrupt,
           CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           TRY_CAST(CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN obj ->> '$.timestamp' END AS TIMESTAMP) AS event_time,
           CASE WHEN json_type(obj, '$.image_text') = 'VARCHAR' THEN obj ->> '$.image_text' END AS ocr_text,
           CASE WHEN json_type(obj, '$.image_file') = 'VARCHAR' THEN obj ->> '$.image_file' END AS raw_file
    FROM parsed
), typed AS (
    SELECT *, CASE WHEN raw_file LIKE 'b''%''' AND length(raw_file) >= 3 THEN substr(raw_file, 3, length(raw_file) - 3) ELSE raw_file END AS image_file
    FROM fields
), pages AS (
    SELECT image_name, event_time AS timestamp, ocr_text, image_file FROM (
        SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY event_time DESC NULLS LAST, file DESC, line DESC) AS rn
        FROM typed WHERE NOT corrupt AND image_name IS NOT NULL
    ) WHERE rn = 1
)
SELECT count(DISTINCT file) AS files_seen, count(*) AS lines,
       count(*) FILTER (WHERE corrupt OR image_name IS NULL) AS bad_lines,
       count(DISTINCT image_name) FILTER (WHERE NOT corrupt) AS loaded
FROM typed
