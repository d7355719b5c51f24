-- Every record under the prefix, unchanged, with the folder date of its key.
SELECT object_key, record_no, text,
       CASE WHEN regexp_full_match(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$')
            THEN CAST(try_strptime(regexp_extract(object_key, '^incoming/([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)$', 2), '%Y/%m/%d') AS DATE)
       END AS folder_date
FROM object_lines
WHERE starts_with(object_key, 'incoming/')
