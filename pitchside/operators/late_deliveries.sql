-- Dated objects written two or more days after their folder date.
WITH d AS (
  SELECT object_key, last_modified,
         regexp_extract(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$', 1) AS feed,
         CAST(try_strptime(regexp_extract(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$', 2), '%Y/%m/%d') AS DATE) AS folder_date
  FROM bucket_objects
  WHERE regexp_full_match(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$')
),
x AS (
  SELECT *, CAST(date_diff('day', folder_date, CAST(last_modified AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
  FROM d WHERE folder_date IS NOT NULL
)
SELECT object_key, feed, folder_date, last_modified, days_late FROM x WHERE days_late >= 2
