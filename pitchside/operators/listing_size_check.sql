-- Objects whose listed size or MD5 tag differs from their stored content.
WITH c AS (
  SELECT object_key,
         sum(strlen(text) + 1) AS content_bytes,
         md5(string_agg(text || chr(10), '' ORDER BY record_no)) AS digest
  FROM object_lines
  GROUP BY object_key
),
x AS (
  SELECT b.object_key, b.size_bytes, CAST(coalesce(c.content_bytes, 0) AS BIGINT) AS content_bytes,
         b.etag = '"' || coalesce(c.digest, md5('')) || '"' AS etag_ok
  FROM bucket_objects b LEFT JOIN c ON c.object_key = b.object_key
)
SELECT object_key, size_bytes, content_bytes, size_bytes = content_bytes AS size_ok, etag_ok
FROM x
WHERE NOT (size_bytes = content_bytes AND etag_ok)
