-- Per registered club, its most recently loaded row (ties as documented).
SELECT id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy, load_id, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY loaded_at DESC, load_id DESC,
               matches_played DESC NULLS LAST, won DESC NULLS LAST, drawn DESC NULLS LAST, lost DESC NULLS LAST,
               possession DESC NULLS LAST, passing_accuracy DESC NULLS LAST,
               club ASC NULLS LAST, nationality ASC NULLS LAST) AS rn
  FROM club_stats_target
  WHERE id IS NOT NULL AND id <> 0
)
WHERE rn = 1
