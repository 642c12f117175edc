-- Greedy 60-character wrap of the whitespace-folded transcription; 28 lines per page.
WITH r AS (
    SELECT DISTINCT record_id, transcription FROM records
), folded AS (
    SELECT record_id, trim(regexp_replace(coalesce(transcription, ''), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS t FROM r
), wrapped AS (
    SELECT record_id, regexp_extract_all(t, '([^ ].{0,59}|[^ ]+)(?: |$)', 1) AS ls FROM folded
), lines AS (
    SELECT record_id, CASE WHEN len(ls) = 0 THEN [''] ELSE ls END AS ls FROM wrapped
), numbered AS (
    SELECT record_id, generate_subscripts(ls, 1) - 1 AS n, unnest(ls) AS line FROM lines
)
SELECT record_id, CAST(n // 28 AS INTEGER) AS page_index, CAST(n % 28 AS INTEGER) AS line_index, line FROM numbered
