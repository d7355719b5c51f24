-- Each winner against the raw zone: new, same or changed.
WITH c AS (
  SELECT object_key, regexp_extract(object_key, '[^/]*$') AS file_name
  FROM bucket_objects
  WHERE starts_with(object_key, 'incoming/') AND storage_class <> 'GLACIER'
),
w AS (
  SELECT c.file_name, max(c.object_key) AS source_key FROM c WHERE c.file_name <> '' GROUP BY c.file_name
)
SELECT w.file_name, w.source_key, b.etag,
       CASE WHEN l.file_name IS NULL THEN 'new'
            WHEN l.source_key = w.source_key AND l.etag IS NOT NULL AND l.etag = b.etag THEN 'same'
            ELSE 'changed' END AS state
FROM w
JOIN bucket_objects b ON b.object_key = w.source_key
LEFT JOIN landed_files l ON l.file_name = w.file_name
