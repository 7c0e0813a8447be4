-- Per stored run: storms, distinct track keys, stored ids, storms with members 1..50 all present.
WITH s AS (SELECT basetime, storm_id, count(DISTINCT (ensemble_no, is_ensemble)) AS k, count(*) AS n,
                  count(DISTINCT CASE WHEN is_ensemble AND ensemble_no BETWEEN 1 AND 50 THEN ensemble_no END) AS m
           FROM tracks GROUP BY basetime, storm_id)
SELECT basetime, count(*) AS n_storms, sum(k)::BIGINT AS n_tracks, sum(n)::BIGINT AS n_track_ids,
       count(*) FILTER (WHERE m = 50) AS complete_storms
FROM s GROUP BY basetime
