-- Share of latest-run members (is_ensemble, ensemble_no <= 50) with type-1 wind above 17.5 per storm and cell.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id, ensemble_no FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
h AS (SELECT DISTINCT m.storm_id, s.cell_id, m.ensemble_no
      FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5)
SELECT storm_id, cell_id, count(*) AS n_members, count(*) / 50.0 AS probability
FROM h GROUP BY storm_id, cell_id
