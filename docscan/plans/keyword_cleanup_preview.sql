-- Distinct records whose keywords contain NOTE, with the stored and the cut value.
SELECT DISTINCT record_id, keywords AS old_keywords, substr(keywords, 1, strpos(keywords, 'NOTE') - 1) AS new_keywords
FROM records
WHERE strpos(keywords, 'NOTE') > 0
