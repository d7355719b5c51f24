-- Rows whose statistics contradict themselves, with the first rule broken.
WITH r AS (
  SELECT *,
    CASE
      WHEN coalesce(matches_played < 0, false) OR coalesce(won < 0, false) OR coalesce(drawn < 0, false) OR coalesce(lost < 0, false) THEN 'negative'
      WHEN matches_played IS NOT NULL AND won IS NOT NULL AND drawn IS NOT NULL AND lost IS NOT NULL
           AND CAST(won AS BIGINT) + drawn + lost <> matches_played THEN 'sum'
      WHEN possession IS NOT NULL AND (isnan(possession) OR possession < 0 OR possession > 100) THEN 'possession_range'
      WHEN passing_accuracy IS NOT NULL AND (isnan(passing_accuracy) OR passing_accuracy < 0 OR passing_accuracy > 100) THEN 'passing_range'
    END AS rule
  FROM club_stats_target
)
SELECT id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy, load_id, loaded_at, rule
FROM r WHERE rule IS NOT NULL
