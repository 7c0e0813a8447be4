-- Per storm and run: the points its last manifest announced, those landed, and whether storm and run are complete.
WITH a AS (SELECT basetime, storm_id, n_points AS n_announced FROM manifests
           QUALIFY row_number() OVER (PARTITION BY basetime, storm_id ORDER BY sent_at DESC, n_points DESC) = 1),
l AS (SELECT basetime, storm_id, count(*) AS n_landed
      FROM (SELECT DISTINCT basetime, storm_id, ensemble_no, ts FROM raw_tracks) GROUP BY 1, 2),
b AS (SELECT basetime, storm_id, n_announced, coalesce(n_landed, 0) AS n_landed,
             coalesce(n_landed, 0) >= coalesce(n_announced, 1000000000) AS complete
      FROM a FULL JOIN l USING (basetime, storm_id))
SELECT basetime, storm_id, n_announced, n_landed, complete, bool_and(complete) OVER (PARTITION BY basetime) AS released FROM b
