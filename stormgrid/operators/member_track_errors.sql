-- Each different forecast point with the later analysis of the same storm at that time, and their distance.
WITH f AS (SELECT DISTINCT basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat FROM raw_tracks),
a AS (SELECT DISTINCT basetime AS ats, storm_id AS sid, first_basetime, lon AS alon, lat AS alat FROM analyses)
SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat,
       (epoch_us(ts) - epoch_us(basetime)) / 3.6e9 AS lead_hours,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(alat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(alat)) * pow(sin(radians(alon - lon) / 2), 2)))) AS error_km
FROM f JOIN a ON sid = storm_id AND ats = ts WHERE ats > basetime AND first_basetime <= basetime
