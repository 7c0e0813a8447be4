-- Distinct staged rows whose non-null keys exist in tracks, cells and series_types.
SELECT DISTINCT * FROM series s
WHERE (s.track_id IS NULL OR s.track_id IN (SELECT track_id FROM tracks))
  AND (s.cell_id IS NULL OR s.cell_id IN (SELECT cell_id FROM cells))
  AND (s.type_id IS NULL OR s.type_id IN (SELECT type_id FROM series_types))
