-- Each distinct landed row tagged with the id of the cell holding it at the grid's level.
WITH lv AS (SELECT (cell_id >> 56) AS l FROM cells LIMIT 1),
d AS (SELECT DISTINCT * FROM raw_tracks),
p AS (SELECT d.*, (lv.l << 56) + (floor((lat + 90) / (4.0 / pow(2, lv.l)))::BIGINT << 28)
                  + floor((lon + 180) / (4.0 / pow(2, lv.l)))::BIGINT AS cell_id FROM d, lv)
SELECT basetime, storm_id, ensemble_no, is_ensemble, ts, lon, lat, cell_id,
       cell_id IN (SELECT cell_id FROM cells) AS in_grid
FROM p
