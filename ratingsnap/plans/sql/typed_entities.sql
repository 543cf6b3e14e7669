-- The current entity versions with their text ids read as integers.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(entity_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(entity_id AS BIGINT) END AS entity_id)
FROM entity_current
