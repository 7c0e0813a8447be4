-- One time-ordered array of distinct (ts, lon, lat) per landed track key.
WITH d AS (SELECT DISTINCT basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat FROM raw_tracks)
SELECT basetime, storm_id, ensemble_no, is_ensemble,
       list({'ts': ts, 'lon': lon, 'lat': lat} ORDER BY ts, lon, lat) AS points, count(*)::INTEGER AS n_points
FROM d GROUP BY basetime, storm_id, ensemble_no, is_ensemble
