-- Non-empty objects sharing an etag anywhere in the store.
SELECT etag, count(*) AS n_objects, list(object_key ORDER BY object_key) AS keys, sum(size_bytes) AS total_bytes
FROM bucket_objects
WHERE size_bytes > 0
GROUP BY etag
HAVING count(*) >= 2
