-- Every file under the image folder as unbroken base64.
SELECT regexp_extract(path, '([^/]*)$', 1) AS image_name, to_base64(content) AS image_file
FROM page_files WHERE starts_with(path, 'file:/srv/scans/data/image/')
