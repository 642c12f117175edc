-- Records and recognised pages in one index: ten best hits per search and the total matched.
WITH docs AS (
    SELECT DISTINCT ON (record_id) * FROM records
), toks AS (
    SELECT record_id,
           coalesce(regexp_extract_all(lower(description), '[\p{L}\p{N}]+'), []::VARCHAR[])
        || coalesce(regexp_extract_all(lower(medical_specialty), '[\p{L}\p{N}]+'), []::VARCHAR[])
        || coalesce(regexp_extract_all(lower(sample_name), '[\p{L}\p{N}]+'), []::VARCHAR[])
        || coalesce(regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+'), []::VARCHAR[])
        || coalesce(regexp_extract_all(lower(keywords), '[\p{L}\p{N}]+'), []::VARCHAR[]) AS t
    FROM docs
), words AS (
    SELECT record_id, len(t) AS doc_length, unnest(t) AS term FROM toks
), post AS (
    SELECT term, record_id, count(*) AS tf, any_value(doc_length) AS doc_length FROM words GROUP BY term, record_id
), df AS (
    SELECT term, count(*) AS df FROM post GROUP BY term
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
), qterms AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM search_requests
), ptoks AS (
    SELECT image_name AS doc_id, coalesce(regexp_extract_all(lower(ocr_text), '[\p{L}\p{N}]+'), []::VARCHAR[]) AS t FROM pages
), pwords AS (
    SELECT doc_id, len(t) AS doc_length, unnest(t) AS term FROM ptoks
), ppost AS (
    SELECT term, doc_id, count(*) AS tf, any_value(doc_length) AS doc_length FROM pwords GROUP BY term, doc_id
), allpost AS (
    SELECT term, 'record:' || CAST(record_id AS VARCHAR) AS doc_id, tf, doc_length FROM post
    UNION ALL SELECT term, 'page:' || doc_id, tf, doc_length FROM ppost
), alldf AS (
    SELECT term, count(*) AS df FROM allpost GROUP BY term
), scored AS (
    SELECT q.query_id, p.doc_id,
           round(sum(sqrt(p.tf) * (1 + ln(((SELECT count(*) FROM docs) + (SELECT count(*) FROM pages)) / (d.df + 1))) / sqrt(p.doc_length)), 6) AS score
    FROM qterms q JOIN allpost p USING (term) JOIN alldf d USING (term) GROUP BY q.query_id, p.doc_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank,
           count(*) OVER (PARTITION BY query_id) AS total FROM scored
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score, total FROM ranked WHERE rank <= 10
