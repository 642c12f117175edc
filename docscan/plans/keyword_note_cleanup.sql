-- Every record row with its keywords cut before the first upper-case NOTE.
SELECT record_id, medical_specialty,
       CASE WHEN strpos(keywords, 'NOTE') > 0 THEN substr(keywords, 1, strpos(keywords, 'NOTE') - 1) ELSE keywords END AS keywords
FROM records
