-- Object versions loaded successfully more than once, and the rows the repeats added.
WITH loads AS (
  SELECT h.object_key, h.etag, h.load_id, h.loaded_at,
         (SELECT count(*) FROM club_stats_target t WHERE t.load_id = h.load_id) AS n_rows
  FROM load_history h
  WHERE h.status IN ('LOADED', 'PARTIALLY_LOADED')
)
SELECT object_key, etag, count(*) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       sum(n_rows) AS rows_total,
       sum(n_rows) - (list(n_rows ORDER BY loaded_at, load_id))[1] AS rows_extra
FROM loads
GROUP BY object_key, etag
HAVING count(*) >= 2
