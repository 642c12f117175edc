-- Failed pages per UTC day and the error's text before its first colon.
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, trim(split_part(error, ':', 1), ' ') AS reason,
       count(DISTINCT image_name) AS pages, count(*) AS failures
FROM recognition_results WHERE error IS NOT NULL GROUP BY 1, 2
