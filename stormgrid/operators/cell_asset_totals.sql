-- Sum and count of pixel values per grid cell holding each pixel centre.
WITH lv AS (SELECT (cell_id >> 56) AS l, 4.0 / pow(2, cell_id >> 56) AS d FROM cells LIMIT 1),
p AS (SELECT -180 + (col + 0.5) * d / 2 AS lon, 50 - (row + 0.5) * d / 2 AS lat, value, lv.l, lv.d
      FROM asset_pixels, lv WHERE value <> -9999)
SELECT (l << 56) + (floor((lat + 90) / d)::BIGINT << 28) + floor((lon + 180) / d)::BIGINT AS cell_id,
       sum(value) AS total, count(*) AS n_pixels
FROM p GROUP BY 1
