-- Rows more than three population standard deviations from their nationality's mean possession.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(upper(trim(nationality)), '[A-Z]{3}') THEN upper(trim(nationality)) END AS code
  FROM club_stats_target
  WHERE possession IS NOT NULL AND NOT isnan(possession) AND possession BETWEEN 0 AND 100
),
s AS (SELECT code, avg(possession) AS mu, stddev_pop(possession) AS sd FROM r GROUP BY code)
SELECT r.id, r.club, r.nationality, r.matches_played, r.won, r.drawn, r.lost, r.possession, r.passing_accuracy,
       r.load_id, r.loaded_at, (r.possession - s.mu) / s.sd AS z
FROM r JOIN s ON r.code IS NOT DISTINCT FROM s.code
WHERE s.sd > 0 AND abs(r.possession - s.mu) > 3 * s.sd
