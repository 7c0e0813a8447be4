-- The same storm's latest impact merged onto map cells one level coarser than the grid.
WITH latest AS (SELECT max(basetime) AS b FROM tracks),
nm AS (SELECT storm_name FROM tracks, latest
       WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50 AND storm_name IS NOT NULL
       GROUP BY storm_name ORDER BY count(*) DESC, storm_name LIMIT 1),
lv AS (SELECT (cell_id >> 56) AS l FROM cells LIMIT 1),
m AS (SELECT track_id FROM tracks, latest
      WHERE basetime = latest.b AND is_ensemble AND ensemble_no <= 50 AND storm_name = (SELECT storm_name FROM nm)),
w AS (SELECT ((lv.l - 1) << 56) + ((((s.cell_id >> 28) & 268435455) >> 1) << 28) + ((s.cell_id & 268435455) >> 1)
             AS map_cell, s.ts, avg(s.value) AS intensity, count(DISTINCT s.track_id) AS n_members
      FROM series s JOIN m ON s.track_id = m.track_id, lv
      WHERE s.type_id = 1 AND s.cell_id IN (SELECT cell_id FROM cells) GROUP BY 1, 2),
x AS (SELECT ((lv.l - 1) << 56) + ((((e.cell_id >> 28) & 268435455) >> 1) << 28) + ((e.cell_id & 268435455) >> 1)
             AS map_cell, sum(e.exposure) AS exposure
      FROM exposure e, lv WHERE e.cell_id IN (SELECT cell_id FROM cells) GROUP BY 1)
SELECT w.map_cell, w.ts, w.intensity, w.n_members, w.n_members / 50.0 AS probability, x.exposure
FROM w LEFT JOIN x ON w.map_cell = x.map_cell
