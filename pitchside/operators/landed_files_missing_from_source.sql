-- Raw-zone files whose source key is no longer listed.
SELECT file_name, source_key, etag, landed_at
FROM landed_files l
WHERE NOT EXISTS (SELECT 1 FROM bucket_objects b WHERE b.object_key = l.source_key)
