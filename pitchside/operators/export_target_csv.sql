-- The export read back equals the table.
SELECT id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy, load_id, loaded_at
FROM club_stats_target
