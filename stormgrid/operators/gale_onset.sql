-- First time per storm and cell at which at least 5 of 50 members bring gale, with lead hours.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id, ensemble_no FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
c AS (SELECT m.storm_id, s.cell_id, s.ts, count(DISTINCT m.ensemble_no) AS n
      FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5
      GROUP BY m.storm_id, s.cell_id, s.ts HAVING count(DISTINCT m.ensemble_no) >= 5),
f AS (SELECT storm_id, cell_id, min(ts) AS onset_ts FROM c GROUP BY storm_id, cell_id)
SELECT f.storm_id, f.cell_id, f.onset_ts,
       epoch_us(f.onset_ts - (SELECT b FROM latest)) / 3.6e9 AS lead_hours, c.n AS n_members
FROM f JOIN c ON f.storm_id = c.storm_id AND f.cell_id = c.cell_id AND f.onset_ts = c.ts
