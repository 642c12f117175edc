-- Ten best records per logged search when only the sample name is searched.
WITH docs AS (
    SELECT DISTINCT ON (record_id) * FROM records
), toks AS (
    SELECT record_id, coalesce(regexp_extract_all(lower(sample_name), '[\p{L}\p{N}]+'), []::VARCHAR[]) AS t FROM docs
), words AS (
    SELECT record_id, len(t) AS doc_length, unnest(t) AS term FROM toks
), post AS (
    SELECT term, record_id, count(*) AS tf, any_value(doc_length) AS doc_length FROM words GROUP BY term, record_id
), df AS (
    SELECT term, count(*) AS df FROM post GROUP BY term
), qterms AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM search_requests
), scored AS (
    SELECT q.query_id, p.record_id,
           round(sum(sqrt(p.tf) * (1 + ln((SELECT count(*) FROM docs) / (d.df + 1))) / sqrt(p.doc_length)), 6) AS score
    FROM qterms q JOIN post p USING (term) JOIN df d USING (term)
    GROUP BY q.query_id, p.record_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, record_id) AS rank FROM scored
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, record_id, score FROM ranked WHERE rank <= 10
