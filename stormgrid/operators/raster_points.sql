-- Asset pixels with data at their centres; pixels are half a grid cell wide, origin (-180, 50).
WITH p AS (SELECT 4.0 / pow(2, cell_id >> 56) / 2 AS px FROM cells LIMIT 1)
SELECT row, col, -180 + (col + 0.5) * px AS lon, 50 - (row + 0.5) * px AS lat, value
FROM asset_pixels, p WHERE value <> -9999
