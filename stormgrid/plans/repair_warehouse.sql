-- Series rows under the smallest id of their track key, without rows that break a reference or hold no gale
-- wind; of rows with equal keys the largest value.
WITH k AS (SELECT track_id, basetime, storm_id,
                  min(track_id) OVER (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble) AS kept FROM tracks)
SELECT s.cell_id, k.kept AS track_id, s.type_id, max(s.value) AS value, s.ts, k.basetime, k.storm_id
FROM series s JOIN k ON k.track_id = s.track_id
WHERE s.cell_id IN (SELECT cell_id FROM cells) AND s.type_id IN (SELECT type_id FROM series_types)
  AND s.value IS NOT NULL AND NOT isnan(s.value) AND (s.type_id <> 1 OR s.value > 17.5)
GROUP BY ALL
