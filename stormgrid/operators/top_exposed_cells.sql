-- Per storm of the latest run, the ten cells with the largest strike probability times exposure.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id, ensemble_no FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
h AS (SELECT DISTINCT m.storm_id, s.cell_id, m.ensemble_no FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5),
p AS (SELECT storm_id, cell_id, count(*) / 50.0 AS probability FROM h GROUP BY storm_id, cell_id),
e AS (SELECT cell_id, sum(exposure) AS exposure FROM exposure WHERE exposure IS NOT NULL GROUP BY cell_id),
x AS (SELECT p.storm_id, p.cell_id, p.probability, e.exposure, p.probability * e.exposure AS expected
      FROM p JOIN e ON p.cell_id = e.cell_id),
k AS (SELECT *, row_number() OVER (PARTITION BY storm_id ORDER BY expected DESC, cell_id ASC) AS rank FROM x)
SELECT storm_id, cell_id, probability, exposure, expected, rank FROM k WHERE rank <= 10
