-- Bucket, key, first key segment and file name of every trigger path.
SELECT path AS "PATH", regexp_extract(path, '^s3://([^/]*)', 1) AS "BUCKET",
       regexp_extract(path, '^s3://[^/]*/(.*)$', 1) AS "OBJECT_KEY",
       split_part(regexp_extract(path, '^s3://[^/]*/(.*)$', 1), '/', 1) AS "KEY_PREFIX",
       regexp_extract(path, '([^/]*)$', 1) AS "FILE_NAME"
FROM trigger_files
