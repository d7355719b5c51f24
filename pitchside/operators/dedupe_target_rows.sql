-- Distinct nine-value rows with their copies and first and last load times.
SELECT id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy,
       count(*) AS n_copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM club_stats_target
GROUP BY id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy
