WITH dated AS (
    SELECT DISTINCT split_part(object_key, '/', 2) AS feed,
        try_strptime(regexp_extract(object_key, '^incoming/[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$', 1), '%Y/%m/%d')::DATE AS day
    FROM bucket_objects
    WHERE size_bytes > 0 AND NOT regexp_matches(object_key, '/[_.][^/]*$')
), spans AS (
    SELECT feed, min(day) AS lo, max(day) AS hi FROM dated WHERE day IS NOT NULL GROUP BY feed
), missing AS (
    SELECT feed, d::DATE AS day FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) AS s(d)
    EXCEPT
    SELECT feed, day FROM dated
), runs AS (
    SELECT feed, day, day - row_number() OVER (PARTITION BY feed ORDER BY day)::INT AS run FROM missing
)
SELECT feed, min(day), max(day), count(*)::INT FROM runs GROUP BY feed, run
