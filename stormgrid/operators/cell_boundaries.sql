-- Decoded centre and closed boundary ring of each cell.
WITH d AS (SELECT cell_id, 4.0 / pow(2, cell_id >> 56) AS s,
                  -180 + (cell_id & 268435455) * 4.0 / pow(2, cell_id >> 56) AS w,
                  -90 + ((cell_id >> 28) & 268435455) * 4.0 / pow(2, cell_id >> 56) AS so FROM cells)
SELECT cell_id, w + s / 2 AS lon, so + s / 2 AS lat,
       [[w, so], [w + s, so], [w + s, so + s], [w, so + s], [w, so]] AS boundary
FROM d
