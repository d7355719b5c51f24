-- Objects under the prefix at any depth, folder markers skipped.
SELECT object_key AS path,
       regexp_extract(object_key, '[^/]*$') AS file_name,
       size_bytes AS length
FROM bucket_objects
WHERE starts_with(object_key, 'incoming/') AND NOT ends_with(object_key, '/')
