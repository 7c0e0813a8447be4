-- Each landed storm code once.
SELECT DISTINCT storm_id FROM raw_tracks
