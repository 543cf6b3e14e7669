SELECT entity_id, version_id, loaded_at, cdi, afm, min(loaded_at) OVER (PARTITION BY entity_id) AS first_loaded_at
FROM typed_entities
WHERE entity_id IS NOT NULL AND loaded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY loaded_at DESC, version_id DESC, cdi DESC, afm DESC) = 1
