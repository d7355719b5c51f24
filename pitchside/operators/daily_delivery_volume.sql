-- Objects, bytes and data records per feed and folder date.
WITH d AS (
  SELECT object_key, size_bytes,
         regexp_extract(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$', 1) AS feed,
         CAST(try_strptime(regexp_extract(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$', 2), '%Y/%m/%d') AS DATE) AS folder_date
  FROM bucket_objects
  WHERE regexp_full_match(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$')
),
r AS (
  SELECT object_key, count(*) AS n
  FROM object_lines
  WHERE record_no > 1 AND regexp_replace(text, '\r$', '') <> ''
  GROUP BY object_key
)
SELECT feed, folder_date, count(*) AS n_objects, sum(size_bytes) AS n_bytes, coalesce(sum(n), 0) AS n_records
FROM d LEFT JOIN r USING (object_key)
WHERE folder_date IS NOT NULL
GROUP BY feed, folder_date
