-- The raw zone after an extract: winners copied again, plus landed files without a winner.
WITH c AS (
  SELECT object_key, etag, regexp_extract(object_key, '[^/]*$') AS file_name
  FROM bucket_objects
  WHERE starts_with(object_key, 'incoming/') AND storage_class <> 'GLACIER'
),
w AS (
  SELECT file_name, max(object_key) AS source_key FROM c WHERE file_name <> '' GROUP BY file_name
)
SELECT w.file_name, w.source_key, b.etag, true AS copied
FROM w JOIN bucket_objects b ON b.object_key = w.source_key
UNION ALL
SELECT l.file_name, l.source_key, l.etag, false AS copied
FROM landed_files l
WHERE l.file_name NOT IN (SELECT file_name FROM w)
