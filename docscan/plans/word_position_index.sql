-- Per page and word key, every position in reading order.
WITH w AS (
    SELECT *, replace(replace(text, '.', ''), '$', '') AS word_key
    FROM (SELECT DISTINCT * FROM layout_rows) WHERE conf <> -1 AND text IS NOT NULL
)
SELECT image_name, word_key,
       list({'page_num': page_num, 'block_num': block_num, 'par_num': par_num, 'line_num': line_num, 'word_num': word_num,
             'left': "left", 'top': top, 'width': width, 'height': height}
            ORDER BY block_num, par_num, line_num, word_num) AS positions,
       count(*) AS n
FROM w GROUP BY image_name, word_key
