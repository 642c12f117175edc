-- Per page: words, mean confidence, words below 60 and blank words.
SELECT image_name,
       count(*) FILTER (WHERE level = 5) AS words,
       avg(conf) FILTER (WHERE level = 5) AS mean_conf,
       count(*) FILTER (WHERE level = 5 AND conf < 60) AS low_conf_words,
       count(*) FILTER (WHERE level = 5 AND (text IS NULL OR regexp_matches(text, '^\s*$'))) AS blank_words
FROM (SELECT DISTINCT * FROM layout_rows) GROUP BY image_name
