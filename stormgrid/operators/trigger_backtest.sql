-- Per country and number of members that must agree: alarms that came true, false alarms, misses and mean warning time.
WITH past AS (SELECT * FROM raw_tracks WHERE basetime + INTERVAL 240 HOUR <= (SELECT max(basetime) FROM analyses)),
m AS (SELECT DISTINCT basetime, storm_id, ensemble_no, lon, lat FROM past
      WHERE is_ensemble AND ensemble_no BETWEEN 1 AND 50 AND ts > basetime AND ts <= basetime + INTERVAL 240 HOUR
        AND (epoch_us(ts) - epoch_us(basetime)) % (12 * 3600000000) = 0),
o AS (SELECT DISTINCT p.basetime, p.storm_id, 0 AS ensemble_no, a.lon, a.lat, a.basetime AS seen
      FROM (SELECT DISTINCT basetime, storm_id FROM past) p JOIN analyses a ON a.storm_id = p.storm_id
      WHERE a.basetime > p.basetime AND a.basetime <= p.basetime + INTERVAL 240 HOUR AND a.first_basetime <= p.basetime
        AND (epoch_us(a.basetime) - epoch_us(p.basetime)) % (12 * 3600000000) = 0),
near AS (SELECT DISTINCT x.basetime, x.storm_id, x.ensemble_no, c.cell_id, x.seen
         FROM (SELECT *, NULL AS seen FROM m UNION ALL SELECT * FROM o) x JOIN cells c ON c.lat BETWEEN x.lat - 1.1 AND x.lat + 1.1
         WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - x.lat) / 2), 2)
               + cos(radians(x.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - x.lon) / 2), 2)))) <= 120),
edges_src AS (SELECT region_key, unnest(generate_series(1, len(geometry))) AS p, geometry FROM regions),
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
pairs AS (SELECT basetime, region_key, count(DISTINCT ensemble_no) FILTER (WHERE ensemble_no > 0) AS n, min(seen) AS arrival
          FROM near JOIN cell_region USING (cell_id) GROUP BY basetime, storm_id, region_key)
SELECT region_key, k::INT AS min_members, count(*) FILTER (WHERE n >= k AND arrival IS NOT NULL) AS n_hits,
       count(*) FILTER (WHERE n >= k AND arrival IS NULL) AS n_false, count(*) FILTER (WHERE n < k AND arrival IS NOT NULL) AS n_missed,
       avg((epoch_us(arrival) - epoch_us(basetime)) / 3.6e9) FILTER (WHERE n >= k) AS mean_lead_hours
FROM pairs, generate_series(1, 50) AS levels(k) GROUP BY region_key, k
