-- Every cell of the grid's level on the whole globe: coast distance of the listed cell, sum of the asset pixels
-- whose centres it holds, and the smallest region containing its centre.
WITH edges_src AS (SELECT region_key, unnest(generate_series(1, len(geometry))) AS p, geometry FROM regions),
rings_src AS (SELECT region_key, p, unnest(generate_series(1, len(geometry[p]))) AS r, geometry[p] AS rings FROM edges_src),
pts_src AS (SELECT region_key, p, rings[r] AS pts FROM rings_src WHERE len(rings[r]) >= 2),
edges AS (SELECT region_key, p, pts[i][1] AS x1, pts[i][2] AS y1, pts[(i % len(pts)) + 1][1] AS x2,
                 pts[(i % len(pts)) + 1][2] AS y2
          FROM (SELECT region_key, p, pts, unnest(generate_series(1, len(pts))) AS i FROM pts_src)
          WHERE pts[i][2] <> pts[(i % len(pts)) + 1][2]),
l AS (SELECT max(cell_id >> 56) AS l, 4.0 / pow(2, max(cell_id >> 56)) AS d FROM cells),
g AS (SELECT (l << 56) + (r << 28) + c AS cell_id, -180 + (c + 0.5) * d AS lon, -90 + (r + 0.5) * d AS lat
      FROM l, range(0, 2880) rr(r), range(0, 5760) cc(c) WHERE r < 180 / d AND c < 360 / d),
a AS (SELECT (l << 56) + (floor((50 - (p.row + 0.5) * d / 2 + 90) / d)::BIGINT << 28)
             + floor((p.col + 0.5) / 2)::BIGINT AS cell_id, sum(p.value) AS exposure
      FROM asset_pixels p, l WHERE p.value <> -9999 GROUP BY 1),
rg AS (SELECT cell_id, min(region_key) AS region_key FROM (
        SELECT g.cell_id, e.region_key, e.p FROM g JOIN edges e ON g.lat >= least(e.y1, e.y2) AND g.lat < greatest(e.y1, e.y2)
        WHERE g.lon < e.x1 + (g.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
        GROUP BY g.cell_id, e.region_key, e.p HAVING count(*) % 2 = 1) GROUP BY cell_id)
SELECT g.cell_id, g.lon, g.lat, c.dist_coast, a.exposure, rg.region_key
FROM g LEFT JOIN cells c ON c.cell_id = g.cell_id LEFT JOIN a ON a.cell_id = g.cell_id LEFT JOIN rg ON rg.cell_id = g.cell_id
