-- Page files per document and whether its page sequence is complete.
WITH listing AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS name, length, modificationTime
    FROM page_files
    WHERE starts_with(path, 'file:/srv/scans/data/image/') AND strpos(substr(path, length('file:/srv/scans/data/image/') + 1), '/') = 0
      AND ends_with(path, '.jpg')
), pages AS (
    SELECT name, regexp_replace(regexp_replace(name, '\.jpg$', ''), '-[0-9]+$', '') AS doc_name,
           CAST(nullif(regexp_extract(name, '-([0-9]+)\.jpg$', 1), '') AS BIGINT) AS page
    FROM listing
)
SELECT doc_name, count(*) AS pages,
       (count(*) = 1 AND count(*) FILTER (WHERE page IS NULL) = 1)
       OR (count(*) FILTER (WHERE page IS NULL) = 0 AND count(DISTINCT page) = count(*) AND min(page) = 0 AND max(page) = count(*) - 1) AS complete
FROM pages GROUP BY doc_name
