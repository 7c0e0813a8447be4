-- Strike probability per storm and cell in the latest run and in the storm's previous run.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
st AS (SELECT DISTINCT storm_id FROM tracks, latest WHERE basetime = latest.b),
prev AS (SELECT t.storm_id, max(t.basetime) AS pb FROM tracks t, latest
         WHERE t.basetime < latest.b AND t.storm_id IN (SELECT storm_id FROM st) GROUP BY t.storm_id),
m AS (SELECT t.track_id, t.storm_id, t.ensemble_no, t.basetime = latest.b AS is_latest
      FROM tracks t JOIN prev ON t.storm_id = prev.storm_id, latest
      WHERE t.is_ensemble AND t.ensemble_no <= 50 AND (t.basetime = latest.b OR t.basetime = prev.pb)),
h AS (SELECT DISTINCT m.storm_id, s.cell_id, m.is_latest, m.ensemble_no FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5),
c AS (SELECT storm_id, cell_id, count(*) FILTER (WHERE is_latest) / 50.0 AS p_latest,
             count(*) FILTER (WHERE NOT is_latest) / 50.0 AS p_previous
      FROM h GROUP BY storm_id, cell_id)
SELECT c.storm_id, c.cell_id, prev.pb AS previous_basetime, c.p_latest, c.p_previous, c.p_latest - c.p_previous AS delta
FROM c JOIN prev ON c.storm_id = prev.storm_id
