-- Every landed row as landed.
SELECT * FROM raw_tracks
