-- Cells named by the decoded id list, each once.
WITH c AS (SELECT lower(trim(idx, ' \t\n\r')) AS t FROM cell_codes),
ids AS (SELECT DISTINCT ('0x' || t)::UBIGINT::BIGINT AS cell_id FROM c WHERE regexp_full_match(t, '[0-9a-f]{1,16}'))
SELECT * FROM cells WHERE cell_id IN (SELECT cell_id FROM ids)
