-- Boxes of lines (4), paragraphs (3) and blocks (2) as unions of their word boxes.
WITH w AS (SELECT * FROM (SELECT DISTINCT * FROM layout_rows) WHERE level = 5)
SELECT image_name, 4 AS level, block_num, par_num, line_num, min("left") AS "left", min(top) AS top,
       max("left" + width) - min("left") AS width, max(top + height) - min(top) AS height
FROM w GROUP BY image_name, block_num, par_num, line_num
UNION ALL
SELECT image_name, 3, block_num, par_num, 0, min("left"), min(top), max("left" + width) - min("left"), max(top + height) - min(top)
FROM w GROUP BY image_name, block_num, par_num
UNION ALL
SELECT image_name, 2, block_num, 0, 0, min("left"), min(top), max("left" + width) - min("left"), max(top + height) - min(top)
FROM w GROUP BY image_name, block_num
