WITH codes AS (
    SELECT *,
           translate(trim(cdi, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_cdi,
           translate(trim(afm, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_afm
    FROM (SELECT 'legacy' AS generation, * FROM entity_legacy UNION ALL SELECT 'current', * FROM typed_entities)
    WHERE entity_id IS NOT NULL AND version_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY generation, entity_id, version_id ORDER BY cdi DESC, afm DESC) = 1
)
SELECT entity_id, version_id,
       CASE WHEN c.generation IS NULL THEN 'only_legacy'
            WHEN l.generation IS NULL THEN 'only_current'
            WHEN (l.plain_cdi, l.plain_afm) IS NOT DISTINCT FROM (c.plain_cdi, c.plain_afm) THEN 'spelling'
            ELSE 'different' END AS status,
       l.cdi AS legacy_cdi, c.cdi AS current_cdi, l.afm AS legacy_afm, c.afm AS current_afm
FROM (SELECT * FROM codes WHERE generation = 'legacy') l
FULL JOIN (SELECT * FROM codes WHERE generation = 'current') c USING (entity_id, version_id)
WHERE l.generation IS NULL OR c.generation IS NULL OR (l.cdi, l.afm) IS DISTINCT FROM (c.cdi, c.afm)
