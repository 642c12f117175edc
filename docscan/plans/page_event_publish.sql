-- One keyless JSON message per page image.
WITH listing AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS name, length, modificationTime
    FROM page_files
    WHERE starts_with(path, 'file:/srv/scans/data/image/') AND strpos(substr(path, length('file:/srv/scans/data/image/') + 1), '/') = 0
      AND ends_with(path, '.jpg')
)
SELECT 'data/image/' || name AS image_name, CAST(json_object('image_name', 'data/image/' || name) AS VARCHAR) AS value FROM listing
