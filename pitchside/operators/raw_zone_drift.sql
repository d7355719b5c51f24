WITH files AS (
    SELECT regexp_extract(object_key, '[^/]*$') AS file_name, max(object_key) AS object_key
    FROM bucket_objects
    WHERE starts_with(object_key, 'incoming/') AND storage_class <> 'GLACIER' AND NOT ends_with(object_key, '/')
    GROUP BY ALL
), texts AS (
    SELECT file_name, text, 1 AS n FROM object_lines JOIN files USING (object_key)
    UNION ALL
    SELECT file_name, text, -1 FROM landed_file_lines WHERE file_name IN (SELECT file_name FROM files)
)
SELECT file_name, text, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END, abs(sum(n))::BIGINT
FROM texts
WHERE file_name IN (SELECT file_name FROM landed_files)
GROUP BY file_name, text
HAVING sum(n) <> 0
