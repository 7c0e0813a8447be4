-- Per cell over all stored runs: runs and storm runs with gale, first and last run, strongest value.
WITH g AS (SELECT s.cell_id, t.basetime, t.storm_id, s.value
           FROM series s JOIN tracks t ON s.track_id = t.track_id
           WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5)
SELECT cell_id, count(DISTINCT basetime) AS n_runs, count(DISTINCT (basetime, storm_id)) AS n_storm_runs,
       min(basetime) AS first_run, max(basetime) AS last_run, max(value) AS max_value
FROM g GROUP BY cell_id
