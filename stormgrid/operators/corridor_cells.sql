-- Per storm and run, cells within 6 planar degrees (longitude the short way) of a segment of a kept track.
WITH u AS (SELECT DISTINCT ON (basetime, storm_id, ensemble_no, is_ensemble, ts) * FROM raw_tracks
           ORDER BY basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre NULLS FIRST,
                    p_env NULLS FIRST, rmw_km NULLS FIRST),
k AS (SELECT basetime, storm_id, lon, lat, count(*) OVER w0 AS n, lead(lon) OVER w AS x2, lead(lat) OVER w AS y2
      FROM u
      WINDOW w0 AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble),
             w AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble ORDER BY ts)),
seg AS (SELECT DISTINCT basetime, storm_id, lon AS x1, lat AS y1, x2, y2 FROM k WHERE n >= 2 AND x2 IS NOT NULL),
s2 AS (SELECT *, ((x2 - x1 + 180) % 360 + 360) % 360 - 180 AS sx, y2 - y1 AS sy FROM seg),
s3 AS (SELECT *, sx * sx + sy * sy AS seg2 FROM s2),
pr AS (SELECT s3.basetime, s3.storm_id, c.cell_id, ((c.lon - s3.x1 + 180) % 360 + 360) % 360 - 180 AS ax,
              c.lat - s3.y1 AS ay, s3.sx, s3.sy, s3.seg2
       FROM s3 JOIN cells c ON c.lat >= least(s3.y1, s3.y2) - 6 AND c.lat <= greatest(s3.y1, s3.y2) + 6),
pt AS (SELECT *, CASE WHEN seg2 > 0 THEN least(greatest((ax * sx + ay * sy) / seg2, 0.0), 1.0) ELSE 0.0 END AS t FROM pr),
corridor AS (SELECT DISTINCT basetime, storm_id, cell_id FROM pt
             WHERE sqrt((ax - t * sx) * (ax - t * sx) + (ay - t * sy) * (ay - t * sy)) <= 6)
SELECT basetime, storm_id, cell_id FROM corridor
