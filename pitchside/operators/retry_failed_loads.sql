-- Still-listed objects whose latest load attempt failed.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM load_history)
  WHERE rn = 1
)
SELECT l.object_key, l.loaded_at AS failed_at, l.error_message, b.etag AS current_etag,
       l.etag IS NULL OR b.etag <> l.etag AS changed_since
FROM latest l JOIN bucket_objects b ON b.object_key = l.object_key
WHERE l.status = 'LOAD_FAILED'
