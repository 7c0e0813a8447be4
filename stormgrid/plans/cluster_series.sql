-- Every stored row, unchanged.
SELECT * FROM series
