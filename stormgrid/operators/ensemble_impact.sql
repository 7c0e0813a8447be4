-- Ensemble impact of the latest run's named storm with the most member tracks (ties by name);
-- map cells one level coarser than the grid.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
nm AS (SELECT storm_name FROM tracks, latest
       WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50 AND storm_name IS NOT NULL
       GROUP BY storm_name ORDER BY count(*) DESC, storm_name LIMIT 1),
lv AS (SELECT (cell_id >> 56) AS l FROM cells LIMIT 1),
m AS (SELECT track_id FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50 AND storm_name = (SELECT storm_name FROM nm)),
r AS (SELECT s.cell_id, s.ts, s.value, e.exposure FROM series s JOIN m ON s.track_id = m.track_id
      JOIN exposure e ON e.cell_id = s.cell_id
      WHERE s.type_id = 1 AND s.cell_id IN (SELECT cell_id FROM cells)),
g AS (SELECT cell_id, ts, avg(value) AS intensity, count(*) // 50 AS density, count(*) / 50.0 AS probability,
             avg(exposure) AS exposure FROM r GROUP BY cell_id, ts)
SELECT g.*, epoch_us(ts) / 1e6 AS epoch,
       ((lv.l - 1) << 56) + ((((cell_id >> 28) & 268435455) >> 1) << 28) + ((cell_id & 268435455) >> 1) AS map_cell
FROM g, lv
