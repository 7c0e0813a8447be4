-- Stored values strictly above 17.5 m/s; null and NaN never pass.
SELECT * FROM series WHERE value IS NOT NULL AND NOT isnan(value) AND value > 17.5
