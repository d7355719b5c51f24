-- The twenty objects under the prefix with the most records.
WITH o AS (
  SELECT b.object_key, b.size_bytes, count(l.record_no) AS n_records
  FROM bucket_objects b LEFT JOIN object_lines l ON l.object_key = b.object_key
  WHERE starts_with(b.object_key, 'incoming/')
  GROUP BY b.object_key, b.size_bytes
)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, object_key) AS INTEGER) AS rank,
       object_key, n_records, size_bytes
FROM o
ORDER BY rank
LIMIT 20
