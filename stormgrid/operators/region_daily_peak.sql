-- Latest run, per region and UTC day: peak gale value, distinct gale cells, their summed exposure.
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
t AS (SELECT track_id FROM tracks WHERE basetime = (SELECT max(basetime) FROM tracks)),
r AS (SELECT cr.region_key, s.ts::DATE AS day, s.cell_id, max(s.value) AS v
      FROM series s JOIN cell_region cr ON cr.cell_id = s.cell_id
      WHERE s.track_id IN (SELECT track_id FROM t) AND s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value)
        AND s.value > 17.5 AND s.cell_id IN (SELECT cell_id FROM cells)
      GROUP BY cr.region_key, s.ts::DATE, s.cell_id),
ce AS (SELECT cell_id, sum(exposure) AS exposure FROM exposure GROUP BY cell_id)
SELECT r.region_key, g.iso_a3, r.day, max(r.v) AS max_wind, count(*) AS n_cells, sum(ce.exposure) AS exposure
FROM r JOIN regions g ON g.region_key = r.region_key LEFT JOIN ce ON ce.cell_id = r.cell_id
GROUP BY r.region_key, g.iso_a3, r.day
