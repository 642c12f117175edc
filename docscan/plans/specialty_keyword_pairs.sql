-- Unique (specialty, keyword) pairs after cleanup and splitting.
WITH parts AS (
    SELECT medical_specialty,
           list_filter(
               list_transform(
                   flatten(list_transform(string_split(
                       CASE WHEN strpos(keywords, 'NOTE') > 0 THEN substr(keywords, 1, strpos(keywords, 'NOTE') - 1) ELSE keywords END,
                       ','), lambda p: string_split(p, '/'))),
                   lambda k: trim(k, ' ')),
               lambda k: k <> '') AS ks
    FROM records WHERE keywords IS NOT NULL
)
SELECT DISTINCT medical_specialty, unnest(ks) AS keyword FROM parts
