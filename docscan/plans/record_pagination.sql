-- Pages of 28 wrapped lines per distinct record, named after the record's document.
WITH r AS (
    SELECT DISTINCT record_id, medical_specialty, specialty_code, transcription FROM records
), folded AS (
    SELECT record_id,
           regexp_replace(medical_specialty, '[^A-Za-z0-9]', '', 'g') || '_' || CAST(record_id AS VARCHAR) || '_' || CAST(specialty_code AS VARCHAR) AS doc_name,
           trim(regexp_replace(coalesce(transcription, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS t
    FROM r
), wrapped AS (
    SELECT record_id, doc_name, regexp_extract_all(t, '([^ ].{0,59}|[^ ]+)(?: |$)', 1) AS ls FROM folded
), lines AS (
    SELECT record_id, doc_name, CASE WHEN len(ls) = 0 THEN [''] ELSE ls END AS ls FROM wrapped
), numbered AS (
    SELECT record_id, doc_name, generate_subscripts(ls, 1) - 1 AS n, unnest(ls) AS line FROM lines
), pages AS (
    SELECT record_id, doc_name, n // 28 AS page_index, string_agg(line, chr(10) ORDER BY n) AS page_text
    FROM numbered GROUP BY record_id, doc_name, n // 28
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS page_count FROM pages
)
SELECT record_id, doc_name, CAST(page_index AS INTEGER) AS page_index, CAST(page_count AS INTEGER) AS page_count,
       CASE WHEN page_count = 1 THEN doc_name || '.jpg' ELSE doc_name || '-' || CAST(page_index AS VARCHAR) || '.jpg' END AS image_name,
       page_text
FROM counted
