-- First point of each landed track that lies in a region (even-odd rule), its smallest region and lead hours.
-- Where two different rows share a track key and time, the one with the smallest (lon, lat, pressures, radius) counts.
WITH edges_src AS (SELECT region_key, unnest(generate_series(1, len(geometry))) AS p, geometry FROM regions),
rings_src AS (SELECT region_key, p, unnest(generate_series(1, len(geometry[p]))) AS r, geometry[p] AS rings FROM edges_src),
pts_src AS (SELECT region_key, p, rings[r] AS pts FROM rings_src WHERE len(rings[r]) >= 2),
edges AS (SELECT region_key, p, pts[i][1] AS x1, pts[i][2] AS y1, pts[(i % len(pts)) + 1][1] AS x2,
                 pts[(i % len(pts)) + 1][2] AS y2
          FROM (SELECT region_key, p, pts, unnest(generate_series(1, len(pts))) AS i FROM pts_src)
          WHERE pts[i][2] <> pts[(i % len(pts)) + 1][2]),
u AS (SELECT DISTINCT ON (basetime, storm_id, ensemble_no, is_ensemble, ts) * FROM raw_tracks
      ORDER BY basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre NULLS FIRST,
               p_env NULLS FIRST, rmw_km NULLS FIRST),
hit AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, region_key FROM (
          SELECT u.basetime, u.storm_id, u.ensemble_no, u.is_ensemble, u.ts, e.region_key, e.p FROM u JOIN edges e
            ON u.lat >= least(e.y1, e.y2) AND u.lat < greatest(e.y1, e.y2)
          WHERE u.lon < e.x1 + (u.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
          GROUP BY ALL HAVING count(*) % 2 = 1)),
f AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, min(ts) AS first_ts FROM hit GROUP BY ALL),
fr AS (SELECT f.*, (SELECT min(h.region_key) FROM hit h WHERE h.basetime = f.basetime AND h.storm_id = f.storm_id
                    AND h.ensemble_no = f.ensemble_no AND h.is_ensemble IS NOT DISTINCT FROM f.is_ensemble
                    AND h.ts = f.first_ts) AS region_key FROM f)
SELECT fr.basetime, fr.storm_id, fr.ensemble_no, fr.is_ensemble, fr.first_ts, fr.region_key, u.lon, u.lat,
       epoch_us(fr.first_ts - fr.basetime) / 3.6e9 AS lead_hours
FROM fr JOIN u ON u.basetime = fr.basetime AND u.storm_id = fr.storm_id AND u.ensemble_no = fr.ensemble_no
  AND u.is_ensemble IS NOT DISTINCT FROM fr.is_ensemble AND u.ts = fr.first_ts
