-- Per storm of the latest run and time: cells with member gale, largest member share, expected exposure.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
m AS (SELECT track_id, storm_id, ensemble_no FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50),
h AS (SELECT m.storm_id, s.ts, s.cell_id, count(DISTINCT m.ensemble_no) / 50.0 AS share
      FROM series s JOIN m ON s.track_id = m.track_id
      WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5
        AND s.basetime = (SELECT b FROM latest) AND s.cell_id IN (SELECT cell_id FROM cells)
      GROUP BY m.storm_id, s.ts, s.cell_id),
e AS (SELECT cell_id, sum(exposure) AS exposure FROM exposure GROUP BY cell_id)
SELECT h.storm_id, h.ts, epoch_us(h.ts - (SELECT b FROM latest)) / 3.6e9 AS lead_hours, count(*) AS n_cells,
       max(h.share) AS max_share, sum(h.share * coalesce(e.exposure, 0)) AS expected_exposure
FROM h LEFT JOIN e ON e.cell_id = h.cell_id GROUP BY h.storm_id, h.ts
