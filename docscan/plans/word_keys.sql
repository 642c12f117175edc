-- Distinct word rows with '.' and '$' removed from their text.
SELECT image_name, block_num, par_num, line_num, word_num, text, replace(replace(text, '.', ''), '$', '') AS word_key
FROM (SELECT DISTINCT * FROM layout_rows) WHERE conf <> -1
