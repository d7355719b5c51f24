-- Per base name: the greatest key, the most recently written key, and the collisions.
WITH c AS (
  SELECT object_key, last_modified, regexp_extract(object_key, '[^/]*$') AS file_name
  FROM bucket_objects
  WHERE starts_with(object_key, 'incoming/') AND storage_class <> 'GLACIER'
)
SELECT file_name,
       max(object_key) AS winner_key,
       (list(object_key ORDER BY last_modified DESC, object_key DESC))[1] AS latest_key,
       count(*) AS n_keys
FROM c
WHERE file_name <> ''
GROUP BY file_name
