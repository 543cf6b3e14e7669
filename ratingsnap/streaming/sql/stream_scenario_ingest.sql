SELECT DISTINCT * FROM typed_scenarios WHERE entity_id IS NOT NULL AND loaded_at IS NOT NULL
