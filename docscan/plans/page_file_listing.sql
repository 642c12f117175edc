-- Page images directly in the image folder, with size and modification time.
WITH listing AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS name, length, modificationTime
    FROM page_files
    WHERE starts_with(path, 'file:/srv/scans/data/image/') AND strpos(substr(path, length('file:/srv/scans/data/image/') + 1), '/') = 0
      AND ends_with(path, '.jpg')
)
SELECT name AS image_name, length, (modificationTime AT TIME ZONE 'UTC') AS modified FROM listing
