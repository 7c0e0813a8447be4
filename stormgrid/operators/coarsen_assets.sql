-- Asset raster coarsened by a factor of 2, summing values; no-data pixels ignored.
SELECT (row // 2)::INTEGER AS row, (col // 2)::INTEGER AS col, sum(value) AS value, count(*) AS n_pixels
FROM asset_pixels WHERE value <> -9999 GROUP BY row // 2, col // 2
