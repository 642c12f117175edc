-- Per specialty a one-member JSON object holding its sorted distinct keywords.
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
), pairs AS (
    SELECT DISTINCT medical_specialty, unnest(ks) AS keyword FROM parts
)
SELECT medical_specialty, CAST(json_object(medical_specialty, list_sort(list(keyword))) AS VARCHAR) AS keyword_json
FROM pairs WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty
