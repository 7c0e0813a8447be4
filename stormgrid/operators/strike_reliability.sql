-- For every past forecast and cell: the members within 120 km at a 12-hourly step, and whether the storm came
-- that near at one of those steps; then counted by number of members.
WITH past AS (SELECT * FROM raw_tracks WHERE basetime + INTERVAL 240 HOUR <= (SELECT max(basetime) FROM analyses)),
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
pairs AS (SELECT count(*) FILTER (WHERE ensemble_no > 0) AS n, count(*) FILTER (WHERE ensemble_no = 0) AS hit
          FROM near GROUP BY basetime, storm_id, cell_id)
SELECT n::INT AS n_members, count(*) AS n_cells, sum(hit)::BIGINT AS n_hits, sum(hit) / count(*) AS hit_share
FROM pairs GROUP BY n
