-- Every target row with the object, etag and status of its load.
SELECT t.id, t.load_id, t.loaded_at, h.object_key, h.etag, h.status
FROM club_stats_target t LEFT JOIN load_history h ON h.load_id = t.load_id
