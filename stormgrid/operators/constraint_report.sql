-- Violation counts of the nine integrity rules of the stored tables.
SELECT 'tracks' AS table_name, 'track_id_unique' AS rule,
       coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM tracks WHERE track_id IS NOT NULL
                                     GROUP BY track_id HAVING count(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'tracks', 'storm_id_not_null', (SELECT count(*) FROM tracks WHERE storm_id IS NULL)
UNION ALL SELECT 'series', 'track_fk', (SELECT count(*) FROM series WHERE track_id IS NOT NULL
                                         AND track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL))
UNION ALL SELECT 'series', 'cell_fk', (SELECT count(*) FROM series WHERE cell_id IS NOT NULL
                                        AND cell_id NOT IN (SELECT cell_id FROM cells WHERE cell_id IS NOT NULL))
UNION ALL SELECT 'series', 'type_fk', (SELECT count(*) FROM series WHERE type_id IS NOT NULL
                                        AND type_id NOT IN (SELECT type_id FROM series_types WHERE type_id IS NOT NULL))
UNION ALL SELECT 'series_types', 'type_id_unique',
       coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM series_types WHERE type_id IS NOT NULL
                                     GROUP BY type_id HAVING count(*) > 1)), 0)::BIGINT
UNION ALL SELECT 'series_types', 'kind_allowed',
       (SELECT count(*) FROM series_types WHERE kind IS NOT NULL AND kind NOT IN ('hazard', 'impact'))
UNION ALL SELECT 'series_types', 'kind_description_unique',
       coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM series_types
                                     WHERE kind IS NOT NULL AND description IS NOT NULL
                                     GROUP BY kind, description HAVING count(*) > 1)), 0)::BIGINT
UNION ALL SELECT 'exposure', 'cell_fk', (SELECT count(*) FROM exposure WHERE cell_id IS NOT NULL
                                          AND cell_id NOT IN (SELECT cell_id FROM cells WHERE cell_id IS NOT NULL))
