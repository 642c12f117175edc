-- Layout rows carrying a word confidence, repeats kept.
SELECT image_name, block_num, par_num, line_num, word_num, "left", top, width, height, conf, text
FROM layout_rows WHERE conf <> -1
