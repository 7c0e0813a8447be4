-- Per storm, run and time: distinct gale cells and their area (cell size from the id, cosine of centre latitude).
WITH g AS (SELECT DISTINCT t.basetime, t.storm_id, s.ts, s.cell_id
           FROM series s JOIN tracks t ON s.track_id = t.track_id
           WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5
             AND s.cell_id IN (SELECT cell_id FROM cells)),
d AS (SELECT *, 4.0 / pow(2, cell_id >> 56) AS size,
             -90 + (((cell_id >> 28) & 268435455) + 0.5) * 4.0 / pow(2, cell_id >> 56) AS clat FROM g)
SELECT basetime, storm_id, ts, count(*) AS n_cells, sum(pow(size * 111.2, 2) * cos(radians(clat))) AS area_km2
FROM d GROUP BY basetime, storm_id, ts
