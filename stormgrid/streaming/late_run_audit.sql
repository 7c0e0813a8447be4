-- Per run: first landing, rows, and whether a run with a greater basetime landed strictly earlier.
WITH a AS (SELECT basetime, min(landed_at) AS landed_at, count(*) AS n_rows FROM raw_tracks GROUP BY basetime)
SELECT a.basetime, a.landed_at, a.n_rows,
       EXISTS (SELECT 1 FROM a b WHERE b.basetime > a.basetime AND b.landed_at < a.landed_at) AS late,
       NOT EXISTS (SELECT 1 FROM a b WHERE b.basetime > a.basetime AND b.landed_at < a.landed_at) AS becomes_latest
FROM a
