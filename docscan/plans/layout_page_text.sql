-- Page text from word boxes: words by spaces, lines by newlines, paragraphs by blank lines.
WITH d AS (SELECT DISTINCT * FROM layout_rows),
words AS (SELECT image_name, block_num, par_num, line_num, word_num, coalesce(text, '') AS text FROM d WHERE level = 5),
lines AS (
    SELECT image_name, block_num, par_num, line_num, string_agg(text, ' ' ORDER BY word_num) AS t, count(*) AS n
    FROM words GROUP BY ALL
),
paras AS (
    SELECT image_name, block_num, par_num, string_agg(t, chr(10) ORDER BY line_num) AS t, sum(n) AS n
    FROM lines GROUP BY ALL
),
pages AS (
    SELECT image_name, string_agg(t, chr(10) || chr(10) ORDER BY block_num, par_num) AS page_text, sum(n) AS n
    FROM paras GROUP BY ALL
)
SELECT i.image_name, coalesce(p.page_text, '') AS page_text, CAST(coalesce(p.n, 0) AS BIGINT) AS word_count
FROM (SELECT DISTINCT image_name FROM d) i LEFT JOIN pages p USING (image_name)
