-- One row per storm, run and cell with gale-force wind, for runs more than 90 days older than the newest.
SELECT t.basetime, t.storm_id, s.cell_id,
       count(DISTINCT t.ensemble_no) FILTER (WHERE t.is_ensemble AND t.ensemble_no <= 50) AS n_members,
       max(s.value) AS max_value, min(s.ts) AS first_ts, max(s.ts) AS last_ts
FROM series s JOIN tracks t ON s.track_id = t.track_id
WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5
  AND t.basetime + INTERVAL 90 DAY < (SELECT max(basetime) FROM tracks)
GROUP BY t.basetime, t.storm_id, s.cell_id
