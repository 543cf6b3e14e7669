-- Every two entities that share a tax id or a customer code, in both directions.
WITH codes AS (
    SELECT DISTINCT entity_id, kind,
           translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT entity_id, 'afm' AS kind, afm AS code FROM entity_legacy
          UNION ALL
          SELECT entity_id, 'cdi', cdi FROM entity_legacy)
    WHERE plain NOT IN ('', 'T0000000000')
)
SELECT DISTINCT a.entity_id, b.entity_id AS linked_id
FROM codes a
JOIN codes b ON b.kind = a.kind AND b.plain = a.plain AND b.entity_id <> a.entity_id
