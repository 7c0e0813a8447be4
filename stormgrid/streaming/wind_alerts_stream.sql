-- Per storm run and cell with type-1 values of at least 33 m/s: first time, peak, distinct tracks.
SELECT basetime, storm_id, cell_id, min(ts) AS first_ts, max(value) AS peak, count(DISTINCT track_id) AS n_tracks
FROM series WHERE type_id = 1 AND value IS NOT NULL AND NOT isnan(value) AND value >= 33
GROUP BY basetime, storm_id, cell_id
