-- Per storm and cell of the latest run: largest member peak, mean of member peaks, members with a value.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id, ensemble_no FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
p AS (SELECT m.storm_id, s.cell_id, m.ensemble_no, max(s.value) AS peak
      FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value)
      GROUP BY m.storm_id, s.cell_id, m.ensemble_no)
SELECT storm_id, cell_id, max(peak) AS max_wind, avg(peak) AS mean_peak, count(*) AS n_members
FROM p GROUP BY storm_id, cell_id
