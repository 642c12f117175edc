-- Word boxes whose word, as a search term, equals a term of a logged search.
WITH q AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM search_requests
), w AS (
    SELECT *, regexp_replace(lower(text), '[^\p{L}\p{N}]', '', 'g') AS term
    FROM (SELECT DISTINCT * FROM layout_rows) WHERE level = 5 AND text IS NOT NULL
)
SELECT q.query_id, w.term, w.image_name, w.block_num, w.par_num, w.line_num, w.word_num, w."left", w.top, w.width, w.height
FROM w JOIN q USING (term) WHERE w.term <> ''
