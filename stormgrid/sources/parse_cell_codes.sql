-- Distinct ids decoded from trimmed hex texts of 1 to 16 digits, with their canonical text.
WITH c AS (SELECT lower(trim(idx, ' \t\n\r')) AS t FROM cell_codes),
v AS (SELECT DISTINCT t FROM c WHERE regexp_full_match(t, '[0-9a-f]{1,16}')),
d AS (SELECT DISTINCT ('0x' || t)::UBIGINT::BIGINT AS cell_id FROM v)
SELECT cell_id, lower(printf('%x', cell_id)) AS code FROM d
