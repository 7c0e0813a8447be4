-- Grid cells from the listed hex ids: centre, asset value of the pixel under the centre (a pixel owns its
-- western and northern edges; pixels are half a cell wide), and the smallest region containing the centre.
WITH edges_src AS (SELECT region_key, unnest(generate_series(1, len(geometry))) AS p, geometry FROM regions),
rings_src AS (SELECT region_key, p, unnest(generate_series(1, len(geometry[p]))) AS r, geometry[p] AS rings FROM edges_src),
pts_src AS (SELECT region_key, p, rings[r] AS pts FROM rings_src WHERE len(rings[r]) >= 2),
edges AS (SELECT region_key, p, pts[i][1] AS x1, pts[i][2] AS y1, pts[(i % len(pts)) + 1][1] AS x2,
                 pts[(i % len(pts)) + 1][2] AS y2
          FROM (SELECT region_key, p, pts, unnest(generate_series(1, len(pts))) AS i FROM pts_src)
          WHERE pts[i][2] <> pts[(i % len(pts)) + 1][2]),
c AS (SELECT lower(trim(idx, ' \t\n\r')) AS t FROM cell_codes),
ids AS (SELECT DISTINCT ('0x' || t)::UBIGINT::BIGINT AS cell_id FROM c WHERE regexp_full_match(t, '[0-9a-f]{1,16}')),
d AS (SELECT cell_id, cell_id >> 56 AS l, (cell_id >> 28) & 268435455 AS r, cell_id & 268435455 AS cc FROM ids
      WHERE cell_id >= 0),
v AS (SELECT * FROM d WHERE r < 45 * pow(2, l) AND cc < 90 * pow(2, l)),
lv AS (SELECT max(l) AS l FROM v),
g AS (SELECT v.cell_id, -180 + (v.cc + 0.5) * 4.0 / pow(2, v.l) AS lon, -90 + (v.r + 0.5) * 4.0 / pow(2, v.l) AS lat,
             4.0 / pow(2, lv.l) / 2 AS px FROM v, lv),
a AS (SELECT g.cell_id, p.value FROM g JOIN asset_pixels p
        ON p.row = floor((50 - g.lat) / g.px) AND p.col = floor((g.lon + 180) / g.px) WHERE p.value <> -9999),
rg AS (SELECT cell_id, min(region_key) AS region_key FROM (
        SELECT g.cell_id, e.region_key, e.p FROM g JOIN edges e ON g.lat >= least(e.y1, e.y2) AND g.lat < greatest(e.y1, e.y2)
        WHERE g.lon < e.x1 + (g.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
        GROUP BY g.cell_id, e.region_key, e.p HAVING count(*) % 2 = 1) GROUP BY cell_id)
SELECT g.cell_id, g.lon, g.lat, a.value AS asset_value, rg.region_key
FROM g LEFT JOIN a ON a.cell_id = g.cell_id LEFT JOIN rg ON rg.cell_id = g.cell_id
