-- Registered clubs per cleaned nationality with averages of their current rows.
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
coded AS (
  SELECT *, CASE WHEN regexp_full_match(upper(trim(nationality)), '[A-Z]{3}') THEN upper(trim(nationality)) END AS code
  FROM latest
)
SELECT code,
       count(*) AS n_clubs,
       sum(matches_played) AS matches,
       avg(possession) FILTER (WHERE possession IS NOT NULL AND NOT isnan(possession) AND possession BETWEEN 0 AND 100) AS avg_possession,
       avg(passing_accuracy) FILTER (WHERE passing_accuracy IS NOT NULL AND NOT isnan(passing_accuracy) AND passing_accuracy BETWEEN 0 AND 100) AS avg_passing,
       CASE WHEN sum(matches_played) FILTER (WHERE won IS NOT NULL AND matches_played IS NOT NULL) <> 0
            THEN sum(won) FILTER (WHERE won IS NOT NULL AND matches_played IS NOT NULL)
                 / sum(matches_played) FILTER (WHERE won IS NOT NULL AND matches_played IS NOT NULL) END AS win_share
FROM coded
GROUP BY code
