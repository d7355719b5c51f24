-- Target rows without the rows of superseded successful loads.
WITH succ AS (
  SELECT * FROM load_history WHERE status IN ('LOADED', 'PARTIALLY_LOADED')
),
latest AS (
  SELECT object_key, (list(load_id ORDER BY loaded_at DESC, load_id DESC))[1] AS keep_id
  FROM succ GROUP BY object_key
)
SELECT t.*
FROM club_stats_target t
WHERE t.load_id NOT IN (SELECT load_id FROM succ WHERE load_id NOT IN (SELECT keep_id FROM latest))
