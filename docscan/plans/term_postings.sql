-- The term index: tf, document length and document frequency per (term, record).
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
)
SELECT p.term, p.record_id, p.tf, p.doc_length, d.df FROM post p JOIN df d USING (term)
