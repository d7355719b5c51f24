WITH winners AS (
    SELECT regexp_extract(object_key, '[^/]*$') AS file_name, max(object_key) AS object_key
    FROM bucket_objects
    WHERE starts_with(object_key, 'incoming/') AND storage_class <> 'GLACIER' AND NOT ends_with(object_key, '/')
    GROUP BY ALL
)
SELECT file_name, record_no, text, true FROM object_lines JOIN winners USING (object_key)
UNION ALL
SELECT file_name, record_no, text, false FROM landed_file_lines WHERE file_name NOT IN (SELECT file_name FROM winners)
