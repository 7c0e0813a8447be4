-- Per landed storm, run and region: members (1..50) whose first point inside a region lies in it,
-- their share of 50, the region's summed cell exposure, and share times that exposure.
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
          GROUP BY ALL HAVING count(*) % 2 = 1)
        WHERE is_ensemble AND ensemble_no BETWEEN 1 AND 50),
f AS (SELECT basetime, storm_id, ensemble_no, min(ts) AS first_ts FROM hit GROUP BY ALL),
fr AS (SELECT f.basetime, f.storm_id, f.ensemble_no, min(h.region_key) AS region_key FROM f JOIN hit h
         ON h.basetime = f.basetime AND h.storm_id = f.storm_id AND h.ensemble_no = f.ensemble_no AND h.ts = f.first_ts
       GROUP BY ALL),
cr AS (SELECT cell_id, min(region_key) AS region_key FROM (
    SELECT c.cell_id, e.region_key, e.p FROM cells c JOIN edges e
      ON c.lat >= least(e.y1, e.y2) AND c.lat < greatest(e.y1, e.y2)
    WHERE c.lon < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY c.cell_id, e.region_key, e.p HAVING count(*) % 2 = 1) GROUP BY cell_id),
ce AS (SELECT cell_id, sum(exposure) AS exposure FROM exposure WHERE cell_id IN (SELECT cell_id FROM cells)
       GROUP BY cell_id),
rx AS (SELECT cr.region_key, sum(ce.exposure) AS region_exposure FROM cr JOIN ce ON cr.cell_id = ce.cell_id
       GROUP BY cr.region_key),
g AS (SELECT basetime, storm_id, region_key, count(DISTINCT ensemble_no) AS n_members FROM fr GROUP BY ALL)
SELECT g.basetime, g.storm_id, g.region_key, r.iso_a3, g.n_members, g.n_members / 50.0 AS share,
       coalesce(rx.region_exposure, 0.0) AS region_exposure,
       g.n_members / 50.0 * coalesce(rx.region_exposure, 0.0) AS expected_exposure
FROM g LEFT JOIN rx ON rx.region_key = g.region_key LEFT JOIN regions r ON r.region_key = g.region_key
