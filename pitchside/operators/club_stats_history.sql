-- Validity intervals of each registered club's values, one snapshot per load.
WITH snaps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id, load_id
        ORDER BY matches_played DESC NULLS LAST, won DESC NULLS LAST, drawn DESC NULLS LAST, lost DESC NULLS LAST,
                 possession DESC NULLS LAST, passing_accuracy DESC NULLS LAST,
                 club ASC NULLS LAST, nationality ASC NULLS LAST) AS rn
    FROM club_stats_target WHERE id IS NOT NULL AND id <> 0)
  WHERE rn = 1
),
marked AS (
  SELECT *,
    lag(load_id) OVER w IS NULL
    OR club IS DISTINCT FROM lag(club) OVER w
    OR nationality IS DISTINCT FROM lag(nationality) OVER w
    OR matches_played IS DISTINCT FROM lag(matches_played) OVER w
    OR won IS DISTINCT FROM lag(won) OVER w
    OR drawn IS DISTINCT FROM lag(drawn) OVER w
    OR lost IS DISTINCT FROM lag(lost) OVER w
    OR possession IS DISTINCT FROM lag(possession) OVER w
    OR passing_accuracy IS DISTINCT FROM lag(passing_accuracy) OVER w AS opens
  FROM snaps
  WINDOW w AS (PARTITION BY id ORDER BY loaded_at, load_id)
),
versions AS (
  SELECT id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy,
         loaded_at AS valid_from, load_id
  FROM marked WHERE opens
)
SELECT id, club, nationality, matches_played, won, drawn, lost, possession, passing_accuracy, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, load_id) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, load_id) IS NULL AS is_current
FROM versions
