-- Each raw nationality value, its three-letter code and row count.
SELECT nationality,
       CASE WHEN regexp_full_match(upper(trim(nationality)), '[A-Z]{3}') THEN upper(trim(nationality)) END AS cleaned,
       count(*) AS n_rows
FROM club_stats_target
GROUP BY nationality
