WITH texts AS (
    SELECT DISTINCT object_key, regexp_replace(text, '\r$', '') AS text
    FROM object_lines
    WHERE record_no > 1 AND regexp_replace(text, '\r$', '') <> '' AND object_key IN (
        SELECT object_key FROM bucket_objects
        WHERE starts_with(object_key, 'incoming/') AND NOT regexp_matches(object_key, '/[_.][^/]*$')
            AND storage_class <> 'GLACIER' AND size_bytes > 0)
), sizes AS (
    SELECT object_key, count(*) AS n FROM texts GROUP BY object_key
), pairs AS (
    SELECT a.object_key AS key_a, b.object_key AS key_b, count(*) AS n_shared
    FROM texts a JOIN texts b ON a.text = b.text AND a.object_key < b.object_key
    GROUP BY ALL
)
SELECT key_a, key_b, n_shared, x.n + y.n - n_shared AS n_union, n_shared / (x.n + y.n - n_shared) AS share
FROM pairs JOIN sizes x ON x.object_key = key_a JOIN sizes y ON y.object_key = key_b
WHERE 10 * n_shared >= 9 * (x.n + y.n - n_shared)
