-- The newest forecast's strikes per cell, with the hit share of past forecasts with as many members, made never falling:
-- the largest, over all starts up to there, of the smallest mean share from the start to any end from there on.
WITH newest AS (SELECT max(basetime) AS b FROM raw_tracks),
past AS (SELECT * FROM raw_tracks, newest WHERE basetime + INTERVAL 240 HOUR <= b OR basetime = b),
m AS (SELECT DISTINCT basetime, storm_id, ensemble_no, lon, lat FROM past
      WHERE is_ensemble AND ensemble_no BETWEEN 1 AND 50 AND ts > basetime AND ts <= basetime + INTERVAL 240 HOUR
        AND (epoch_us(ts) - epoch_us(basetime)) % (12 * 3600000000) = 0),
o AS (SELECT DISTINCT p.basetime, p.storm_id, 0 AS ensemble_no, a.lon, a.lat
      FROM (SELECT DISTINCT basetime, storm_id FROM past) p JOIN analyses a ON a.storm_id = p.storm_id
      WHERE a.basetime > p.basetime AND a.basetime <= p.basetime + INTERVAL 240 HOUR AND a.first_basetime <= p.basetime
        AND (epoch_us(a.basetime) - epoch_us(p.basetime)) % (12 * 3600000000) = 0),
near AS (SELECT DISTINCT x.basetime, x.storm_id, x.ensemble_no, c.cell_id
         FROM (SELECT * FROM m UNION ALL SELECT * FROM o) x JOIN cells c ON c.lat BETWEEN x.lat - 1.1 AND x.lat + 1.1
         WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - x.lat) / 2), 2)
               + cos(radians(x.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - x.lon) / 2), 2)))) <= 120),
cells_hit AS (SELECT basetime, storm_id, cell_id, count(*) FILTER (WHERE ensemble_no > 0) AS n, count(*) FILTER (WHERE ensemble_no = 0) AS hit
              FROM near GROUP BY basetime, storm_id, cell_id),
k AS (SELECT n, count(*) AS w, sum(hit) AS h FROM cells_hit, newest WHERE n > 0 AND basetime < b GROUP BY n),
spans AS (SELECT i.n AS a, j.n AS z, (SELECT sum(h) / sum(w) FROM k WHERE k.n BETWEEN i.n AND j.n) AS share FROM k i JOIN k j ON i.n <= j.n),
lows AS (SELECT k.n, a, min(share) AS low FROM k JOIN spans ON a <= k.n AND z >= k.n GROUP BY k.n, a),
curve AS (SELECT n, max(low) AS c FROM lows GROUP BY n)
SELECT storm_id, cell_id, n::INT AS n_members, n / 50.0 AS raw_probability,
       coalesce((SELECT max(c) FROM curve WHERE curve.n <= x.n), (SELECT min(c) FROM curve)) AS probability
FROM cells_hit x, newest WHERE x.basetime = b AND n > 0
