-- Each distinct landed row once.
SELECT DISTINCT * FROM raw_tracks
