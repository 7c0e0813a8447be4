-- Track keys with two or more track ids: smallest id kept, the others listed ascending.
SELECT basetime, storm_id, ensemble_no, is_ensemble, count(DISTINCT track_id) AS n_ids, min(track_id) AS kept_id,
       list_sort(list_filter(list(DISTINCT track_id), lambda x: x <> min(track_id))) AS dropped_ids
FROM tracks GROUP BY basetime, storm_id, ensemble_no, is_ensemble HAVING count(DISTINCT track_id) >= 2
