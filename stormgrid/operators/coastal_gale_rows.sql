-- Gale rows of type 1 in cells at most 50 km from the coast.
SELECT s.cell_id, s.track_id, s.value, s.ts, s.basetime, s.storm_id, c.dist_coast
FROM series s JOIN cells c ON s.cell_id = c.cell_id
WHERE s.type_id = 1 AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value > 17.5
  AND c.dist_coast IS NOT NULL AND c.dist_coast <= 50
