-- Per storm of the latest run and region: cells with strike probability > 0, highest probability, expected exposure.
WITH edges_src AS (SELECT region_key, unnest(generate_series(1, len(geometry))) AS p, geometry FROM regions),
rings_src AS (SELECT region_key, p, unnest(generate_series(1, len(geometry[p]))) AS r, geometry[p] AS rings FROM edges_src),
pts_src AS (SELECT region_key, p, rings[r] AS pts FROM rings_src WHERE len(rings[r]) >= 2),
edges AS (SELECT region_key, p, pts[i][1] AS x1, pts[i][2] AS y1, pts[(i % len(pts)) + 1][1] AS x2,
                 pts[(i % len(pts)) + 1][2] AS y2
          FROM (SELECT region_key, p, pts, unnest(generate_series(1, len(pts))) AS i FROM pts_src)
          WHERE pts[i][2] <> pts[(i % len(pts)) + 1][2]),
cell_region AS (SELECT cell_id, min(region_key) AS region_key FROM (
    SELECT c.cell_id, e.region_key, e.p FROM cells c JOIN edges e
      ON c.lat >= least(e.y1, e.y2) AND c.lat < greatest(e.y1, e.y2)
    WHERE c.lon < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY c.cell_id, e.region_key, e.p HAVING count(*) % 2 = 1) GROUP BY cell_id),
latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id, ensemble_no FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
h AS (SELECT DISTINCT m.storm_id, s.cell_id, m.ensemble_no FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5
        AND s.cell_id IN (SELECT cell_id FROM cells)),
p AS (SELECT storm_id, cell_id, count(*) / 50.0 AS probability FROM h GROUP BY storm_id, cell_id),
ce AS (SELECT cell_id, sum(exposure) AS exposure FROM exposure GROUP BY cell_id),
x AS (SELECT p.storm_id, cr.region_key, p.probability, coalesce(ce.exposure, 0) AS exposure
      FROM p JOIN cell_region cr ON p.cell_id = cr.cell_id LEFT JOIN ce ON ce.cell_id = p.cell_id)
SELECT x.storm_id, x.region_key, g.iso_a3, count(*) AS n_cells, max(probability) AS max_probability,
       sum(probability * exposure) AS expected_exposure
FROM x JOIN regions g ON g.region_key = x.region_key GROUP BY x.storm_id, x.region_key, g.iso_a3
