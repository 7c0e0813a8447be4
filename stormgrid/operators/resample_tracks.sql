-- 3-hourly interpolation of tracks with two or more times, anchored at each track's first time.
-- Where two different rows share a track key and time, the one with the smallest (lon, lat, pressures, radius) counts.
WITH u AS (SELECT DISTINCT ON (basetime, storm_id, ensemble_no, is_ensemble, ts) * FROM raw_tracks
           ORDER BY basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre NULLS FIRST,
                    p_env NULLS FIRST, rmw_km NULLS FIRST),
k AS (SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, p_centre, p_env, rmw_km,
             count(*) OVER w0 AS n, min(ts) OVER w0 AS t0,
             lead(ts) OVER w AS t1, lead(lon) OVER w AS lon1, lead(lat) OVER w AS lat1,
             lead(p_centre) OVER w AS pc1, lead(p_env) OVER w AS pe1, lead(rmw_km) OVER w AS rm1
      FROM u
      WINDOW w0 AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble),
             w AS (PARTITION BY basetime, storm_id, ensemble_no, is_ensemble ORDER BY ts)),
s AS (SELECT *, epoch_us(ts) AS tu, epoch_us(t0) AS t0u, epoch_us(t1) AS t1u,
             ceil((epoch_us(ts) - epoch_us(t0)) / 10800000000.0)::BIGINT AS klo FROM k WHERE n >= 2),
g AS (SELECT *, unnest(generate_series(klo, CASE WHEN t1 IS NOT NULL
                                                  THEN ceil((t1u - t0u) / 10800000000.0)::BIGINT - 1
                                                  WHEN (tu - t0u) % 10800000000 = 0 THEN klo ELSE klo - 1 END)) AS kk
      FROM s),
x AS (SELECT *, t0u + kk * 10800000000 AS tg FROM g),
y AS (SELECT *, CASE WHEN t1 IS NOT NULL THEN (tg - tu) / (t1u - tu)::DOUBLE ELSE 0.0 END AS w FROM x)
SELECT basetime, storm_id, ensemble_no, is_ensemble, make_timestamp(tg) AS ts,
       ((lon + w * ((((CASE WHEN t1 IS NOT NULL THEN lon1 ELSE lon END) - lon + 180) % 360 + 360) % 360 - 180)
         + 180) % 360 + 360) % 360 - 180 AS lon,
       (1 - w) * lat + w * (CASE WHEN t1 IS NOT NULL THEN lat1 ELSE lat END) AS lat,
       (1 - w) * p_centre + w * (CASE WHEN t1 IS NOT NULL THEN pc1 ELSE p_centre END) AS p_centre,
       (1 - w) * p_env + w * (CASE WHEN t1 IS NOT NULL THEN pe1 ELSE p_env END) AS p_env,
       (1 - w) * rmw_km + w * (CASE WHEN t1 IS NOT NULL THEN rm1 ELSE rmw_km END) AS rmw_km
FROM y
