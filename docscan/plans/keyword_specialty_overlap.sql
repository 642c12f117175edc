-- Keywords that several specialties share, whatever their case.
WITH pairs AS (
    SELECT trim(lower(medical_specialty), ' ') AS specialty, trim(unnest(string_split_regex(split_part(keywords, 'NOTE', 1), '[,/]')), ' ') AS keyword
    FROM records WHERE keywords IS NOT NULL
)
SELECT lower(keyword) AS keyword, list_sort(list(DISTINCT specialty)) AS specialties, count(DISTINCT specialty) AS n
FROM pairs WHERE keyword <> '' GROUP BY 1 HAVING count(DISTINCT specialty) >= 2
