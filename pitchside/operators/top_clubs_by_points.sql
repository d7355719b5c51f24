-- The twenty current rows with the most points.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY loaded_at DESC, load_id DESC,
                 matches_played DESC NULLS LAST, won DESC NULLS LAST, drawn DESC NULLS LAST, lost DESC NULLS LAST,
                 possession DESC NULLS LAST, passing_accuracy DESC NULLS LAST,
                 club ASC NULLS LAST, nationality ASC NULLS LAST) AS rn
    FROM club_stats_target WHERE id IS NOT NULL AND id <> 0)
  WHERE rn = 1
),
p AS (
  SELECT *, CAST(3 * won + drawn AS INTEGER) AS points FROM latest WHERE won IS NOT NULL AND drawn IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY points DESC, matches_played ASC NULLS LAST, id ASC) AS INTEGER) AS rank,
       id, club, nationality, matches_played, won, drawn, points
FROM p
ORDER BY rank
LIMIT 20
