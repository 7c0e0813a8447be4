-- One summary row per landed storm and run.
SELECT basetime, storm_id, count(DISTINCT (ensemble_no, is_ensemble)) AS n_tracks,
       count(DISTINCT CASE WHEN is_ensemble AND ensemble_no BETWEEN 1 AND 50 THEN ensemble_no END) AS n_members,
       min(ts) AS first_ts, max(ts) AS last_ts,
       min(CASE WHEN NOT isnan(p_centre) THEN p_centre END) AS min_p_centre, min(landed_at) AS landed_at
FROM raw_tracks GROUP BY basetime, storm_id
