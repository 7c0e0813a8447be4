-- Spellings per storm code, season and trimmed lower-cased name.
WITH n AS (SELECT storm_id, year(basetime) AS season, storm_name FROM tracks
           UNION ALL SELECT storm_id, year(basetime), storm_name FROM raw_tracks),
k AS (SELECT *, lower(trim(storm_name)) AS name_key FROM n WHERE storm_name IS NOT NULL AND trim(storm_name) <> '')
SELECT storm_id, season::INTEGER AS season, name_key, count(DISTINCT storm_name)::INTEGER AS n_spellings,
       list_sort(list(DISTINCT storm_name)) AS spellings
FROM k GROUP BY storm_id, season, name_key
