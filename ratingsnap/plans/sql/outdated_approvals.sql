-- Each entity's newest approval known on the run day, where a later one has been loaded since.
WITH genuine AS (
    SELECT entity_id, approved_at, (loaded_at >= {{run_day}}) IS TRUE AS is_new
    FROM typed_scenarios WHERE NOT is_deleted AND is_primary AND approval_status = '2'
)
SELECT DISTINCT entity_id, approved_at
FROM genuine a
WHERE NOT is_new AND (SELECT bool_and(b.is_new) FROM genuine b
                      WHERE b.entity_id = a.entity_id AND b.approved_at > a.approved_at)
