-- Cut at NOTE, split on ',' then '/', trim spaces, drop empties; positions from 1 per distinct record.
WITH r AS (
    SELECT DISTINCT record_id, medical_specialty, keywords FROM records WHERE keywords IS NOT NULL
), parts AS (
    SELECT record_id, medical_specialty,
           list_filter(
               list_transform(
                   flatten(list_transform(string_split(
                       CASE WHEN strpos(keywords, 'NOTE') > 0 THEN substr(keywords, 1, strpos(keywords, 'NOTE') - 1) ELSE keywords END,
                       ','), lambda p: string_split(p, '/'))),
                   lambda k: trim(k, ' ')),
               lambda k: k <> '') AS ks
    FROM r
)
SELECT record_id, CAST(generate_subscripts(ks, 1) AS INTEGER) AS position, medical_specialty, unnest(ks) AS keyword
FROM parts
