-- Holland-type wind for each landed point of a kept track and each cell within 300 km (haversine, 6371 km).
-- Where two different rows share a track key and time, the one with the smallest (lon, lat, pressures, radius) counts.
WITH u AS (SELECT DISTINCT ON (basetime, storm_id, ensemble_no, is_ensemble, ts) * FROM raw_tracks
           ORDER BY basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre NULLS FIRST,
                    p_env NULLS FIRST, rmw_km NULLS FIRST),
k AS (SELECT *, count(*) OVER w0 AS n,
             lag(ts) OVER w AS pts, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat, lag(p_centre) OVER w AS ppc,
             lead(ts) OVER w AS nts, lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat, lead(p_centre) OVER w AS npc
      FROM u
      WINDOW w0 AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble),
             w AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble ORDER BY ts)),
q AS (SELECT *, pts IS NULL AS f FROM k WHERE n >= 2),
pr AS (SELECT *, CASE WHEN f THEN ts ELSE pts END AS ta, CASE WHEN f THEN nts ELSE ts END AS tb,
              CASE WHEN f THEN lon ELSE plon END AS xa, CASE WHEN f THEN nlon ELSE lon END AS xb,
              CASE WHEN f THEN lat ELSE plat END AS ya, CASE WHEN f THEN nlat ELSE lat END AS yb,
              CASE WHEN f THEN p_centre ELSE ppc END AS pa, CASE WHEN f THEN npc ELSE p_centre END AS pb FROM q),
m AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre, p_env, rmw_km,
             2 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians(yb - ya) / 2), 2)
               + cos(radians(ya)) * cos(radians(yb)) * pow(sin(radians(xb - xa) / 2), 2), 0.0), 1.0))) * 1000.0
               / (epoch_us(tb - ta) / 1e6) AS vt,
             CASE WHEN xa = xb AND ya = yb THEN NULL ELSE
               ((degrees(atan2(sin(radians(xb - xa)) * cos(radians(yb)),
                               cos(radians(ya)) * sin(radians(yb)) - sin(radians(ya)) * cos(radians(yb)) * cos(radians(xb - xa))))
                 % 360) + 360) % 360 END AS heading,
             (pb - pa) / (epoch_us(tb - ta) / 1e6 / 3600.0) AS dpdt
      FROM pr WHERE p_centre IS NOT NULL AND p_env IS NOT NULL AND rmw_km IS NOT NULL),
h AS (SELECT *, greatest(p_env - p_centre, 0.0) AS dp, coalesce(vt, 0.0) AS vt0, coalesce(dpdt, 0.0) AS dpdt0 FROM m),
b AS (SELECT *, least(greatest(-4.4e-5 * dp * dp + 0.01 * dp + 0.03 * dpdt0 - 0.014 * abs(lat)
                               + 0.15 * pow(vt0, 0.6 * (1.0 - dp / 215.0)) + 1.0, 1.0), 2.5) AS bb FROM h),
j AS (SELECT b.*, c.cell_id, c.lon AS clon, c.lat AS clat,
             2 * 6371.0 * asin(sqrt(least(greatest(pow(sin((radians(c.lat) - radians(b.lat)) / 2), 2)
               + cos(radians(b.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - b.lon) / 2), 2), 0.0), 1.0))) AS rkm
      FROM b JOIN cells c ON c.lat BETWEEN b.lat - 2.7 AND b.lat + 2.7),
r AS (SELECT *, rkm * 1000.0 AS rr, rmw_km * 1000.0 AS rm, rkm * 1000.0 <= 0 AS eye FROM j WHERE rkm <= 300),
s AS (SELECT *, CASE WHEN eye THEN 1.0 ELSE rr END AS sr FROM r),
t AS (SELECT *, pow(rm / sr, bb) AS y, sr * 7.292e-5 * sin(radians(abs(lat))) AS hh,
             ((degrees(atan2(sin(radians(clon - lon)) * cos(radians(clat)),
                             cos(radians(lat)) * sin(radians(clat)) - sin(radians(lat)) * cos(radians(clat)) * cos(radians(clon - lon))))
               % 360) + 360) % 360 AS brg FROM s),
v AS (SELECT *, CASE WHEN eye THEN 0.0 ELSE sqrt(bb / 1.15 * 100.0 * dp * y * exp(-y) + hh * hh) - hh END AS sp,
             radians(CASE WHEN lat >= 0 THEN brg - 90.0 ELSE brg + 90.0 END) AS dir,
             CASE WHEN eye THEN 1.0 ELSE least(1.0, rm / sr) END AS sc FROM t),
uv AS (SELECT *, sp * sin(dir) + CASE WHEN heading IS NOT NULL THEN vt0 * sin(radians(heading)) ELSE 0.0 END * sc AS uu,
              sp * cos(dir) + CASE WHEN heading IS NOT NULL THEN vt0 * cos(radians(heading)) ELSE 0.0 END * sc AS vv
       FROM v)
SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, cell_id, uu AS u, vv AS v, sqrt(uu * uu + vv * vv) AS wind FROM uv
