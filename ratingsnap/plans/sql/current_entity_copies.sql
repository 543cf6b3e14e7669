-- The rated entity versions that the current generation also holds, with the codes found there.
SELECT i.entity_id, e.cdi, e.afm
FROM entity_identity i
JOIN typed_entities e ON e.entity_id = i.entity_id AND e.version_id = i.entity_version
QUALIFY row_number() OVER (PARTITION BY i.entity_id ORDER BY e.cdi DESC, e.afm DESC) = 1
