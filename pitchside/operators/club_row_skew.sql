-- The twenty ids with the most rows and their share of the table.
WITH c AS (SELECT id, count(*) AS n_rows FROM club_stats_target WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, id) AS INTEGER) AS rank, id, n_rows,
       n_rows / (SELECT count(*) FROM club_stats_target) AS share
FROM c
ORDER BY rank
LIMIT 20
