-- One report row per entity: of several, that with the greatest statement key.
SELECT * FROM rating_snapshot
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY statement_key DESC) = 1
