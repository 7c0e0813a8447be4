-- Every cell with the smallest region containing its centre (even-odd rule), its code as text, a land flag.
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
    GROUP BY c.cell_id, e.region_key, e.p HAVING count(*) % 2 = 1) GROUP BY cell_id)
SELECT c.cell_id, c.lon, c.lat, c.dist_coast, cr.region_key, g.iso_n3 AS region_id, cr.region_key IS NOT NULL AS on_land
FROM cells c LEFT JOIN cell_region cr ON c.cell_id = cr.cell_id LEFT JOIN regions g ON g.region_key = cr.region_key
