-- Per document: page files, how many were announced and how many have recognised text.
WITH listing AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS name, length, modificationTime
    FROM page_files
    WHERE starts_with(path, 'file:/srv/scans/data/image/') AND strpos(substr(path, length('file:/srv/scans/data/image/') + 1), '/') = 0
      AND ends_with(path, '.jpg')
), docpages AS (
    SELECT name, regexp_replace(regexp_replace(name, '\.jpg$', ''), '-[0-9]+$', '') AS doc_name,
           CAST(nullif(regexp_extract(name, '-([0-9]+)\.jpg$', 1), '') AS BIGINT) AS page
    FROM listing
), evparsed AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM (
        SELECT *, TRY(decode(value)) AS v FROM page_events
    )
), named AS (
    SELECT *, CASE WHEN json_type(obj, '$.image_name') = 'VARCHAR' THEN obj ->> '$.image_name' END AS image_name,
           ("timestamp" AT TIME ZONE 'UTC') AS event_time
    FROM evparsed
), parsed AS (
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
), ann AS (
    SELECT DISTINCT image_name FROM named WHERE image_name IS NOT NULL
), rec AS (
    SELECT image_name FROM pages WHERE regexp_replace(coalesce(ocr_text, ''), '[\s\f]+', '', 'g') <> ''
)
SELECT p.doc_name, count(*) AS pages,
       count(*) FILTER (WHERE 'data/image/' || p.name IN (SELECT image_name FROM ann)) AS announced,
       count(*) FILTER (WHERE 'data/image/' || p.name IN (SELECT image_name FROM rec)) AS recognised
FROM docpages p GROUP BY p.doc_name
