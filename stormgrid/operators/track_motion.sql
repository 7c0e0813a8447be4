-- Motion at each landed point of tracks with two or more times: pair (previous, this), first point (this, next).
WITH u AS (SELECT DISTINCT ON (basetime, storm_id, ensemble_no, is_ensemble, ts) * FROM raw_tracks
           ORDER BY basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre NULLS FIRST,
                    p_env NULLS FIRST, rmw_km NULLS FIRST),
d AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, {'lon': lon, 'lat': lat, 'p_centre': p_centre} AS p FROM u),
k AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, p.lon AS lon, p.lat AS lat, p.p_centre AS pc,
             count(*) OVER w0 AS n,
             lag(ts) OVER w AS pts, lag(p.lon) OVER w AS plon, lag(p.lat) OVER w AS plat, lag(p.p_centre) OVER w AS ppc,
             lead(ts) OVER w AS nts, lead(p.lon) OVER w AS nlon, lead(p.lat) OVER w AS nlat, lead(p.p_centre) OVER w AS npc
      FROM d
      WINDOW w0 AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble),
             w AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble ORDER BY ts)),
pr AS (SELECT *, pts IS NULL AS f FROM k WHERE n >= 2),
q AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, ts,
             CASE WHEN f THEN ts ELSE pts END AS ta, CASE WHEN f THEN nts ELSE ts END AS tb,
             CASE WHEN f THEN lon ELSE plon END AS xa, CASE WHEN f THEN nlon ELSE lon END AS xb,
             CASE WHEN f THEN lat ELSE plat END AS ya, CASE WHEN f THEN nlat ELSE lat END AS yb,
             CASE WHEN f THEN pc ELSE ppc END AS pa, CASE WHEN f THEN npc ELSE pc END AS pb FROM pr)
SELECT basetime, storm_id, ensemble_no, is_ensemble, ts,
       2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(yb - ya) / 2), 2)
         + cos(radians(ya)) * cos(radians(yb)) * pow(sin(radians(xb - xa) / 2), 2)))) / (epoch_us(tb - ta) / 1e6) AS vt,
       CASE WHEN xa = xb AND ya = yb THEN NULL ELSE
         (degrees(atan2(sin(radians(xb - xa)) * cos(radians(yb)),
                        cos(radians(ya)) * sin(radians(yb)) - sin(radians(ya)) * cos(radians(yb)) * cos(radians(xb - xa))))
          + 360) % 360 END AS heading,
       (pb - pa) / (epoch_us(tb - ta) / 3.6e9) AS dpdt
FROM q
