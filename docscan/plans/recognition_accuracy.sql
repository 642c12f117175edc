-- Words of each record's transcription that its recognised pages reproduce.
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
), docs AS (
    SELECT DISTINCT ON (record_id) record_id, transcription,
           regexp_replace(medical_specialty, '[^A-Za-z0-9]', '', 'g') || '_' || record_id || '_' || specialty_code AS doc_name
    FROM records
), shown AS (
    SELECT record_id, ocr_text FROM docs JOIN pages
    ON starts_with(image_name, 'data/image/' || doc_name)
       AND regexp_full_match(substr(image_name, length('data/image/' || doc_name) + 1), '(-[0-9]+)?\.jpg')
), source_words AS (
    SELECT record_id, word, count(*) AS n
    FROM (SELECT record_id, unnest(regexp_extract_all(lower(transcription), '[\p{L}\p{N}]+')) AS word FROM docs) GROUP BY ALL
), shown_words AS (
    SELECT record_id, word, count(*) AS n
    FROM (SELECT record_id, unnest(regexp_extract_all(lower(ocr_text), '[\p{L}\p{N}]+')) AS word FROM shown) GROUP BY ALL
), sums AS (
    SELECT record_id, count(*) AS pages,
           coalesce((SELECT sum(n) FROM source_words w WHERE w.record_id = s.record_id), 0)::BIGINT AS source_words,
           coalesce((SELECT sum(n) FROM shown_words w WHERE w.record_id = s.record_id), 0)::BIGINT AS recognised_words,
           coalesce((SELECT sum(least(a.n, b.n)) FROM source_words a JOIN shown_words b USING (record_id, word) WHERE a.record_id = s.record_id), 0)::BIGINT AS matched_words
    FROM shown s GROUP BY record_id
)
SELECT *, matched_words / nullif(source_words, 0) AS recall, matched_words / nullif(recognised_words, 0) AS precision FROM sums
