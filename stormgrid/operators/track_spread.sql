-- Member distance (haversine, 6371 km) from the deterministic position per storm, run and time.
-- Where two different rows share a track key and time, the one with the smallest (lon, lat, pressures, radius) counts.
WITH d AS (SELECT DISTINCT ON (basetime, storm_id, ensemble_no, is_ensemble, ts) * FROM raw_tracks
           ORDER BY basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre NULLS FIRST,
                    p_env NULLS FIRST, rmw_km NULLS FIRST),
r AS (SELECT * FROM d WHERE ensemble_no = 0 AND is_ensemble = false),
m AS (SELECT * FROM d WHERE is_ensemble AND ensemble_no BETWEEN 1 AND 50),
j AS (SELECT m.basetime, m.storm_id, m.ts,
             2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - m.lat) / 2), 2)
               + cos(radians(m.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - m.lon) / 2), 2)))) AS km
      FROM m JOIN r ON m.basetime = r.basetime AND m.storm_id = r.storm_id AND m.ts = r.ts)
SELECT basetime, storm_id, ts, epoch_us(ts - basetime) / 3.6e9 AS lead_hours, count(*) AS n_members,
       avg(km) AS mean_km, max(km) AS max_km
FROM j GROUP BY basetime, storm_id, ts
