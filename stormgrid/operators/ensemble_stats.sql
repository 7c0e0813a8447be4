-- Latest-run members of every storm: per storm, cell and time, mean wind, member count share and exposure.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id FROM tracks, latest WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
r AS (SELECT m.storm_id, s.cell_id, s.ts, s.value, e.exposure
      FROM series s JOIN m ON s.track_id = m.track_id
      JOIN exposure e ON e.cell_id = s.cell_id
      WHERE s.type_id = 1 AND s.cell_id IN (SELECT cell_id FROM cells))
SELECT storm_id, cell_id, ts, avg(value) AS intensity, count(*) // 50 AS density, count(*) / 50.0 AS probability,
       avg(exposure) AS exposure
FROM r GROUP BY storm_id, cell_id, ts
