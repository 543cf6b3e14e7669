SELECT s.entity_id, s.loaded_at, coalesce(e.version_id, 0) AS entity_version, e.loaded_at AS version_loaded_at
FROM (SELECT DISTINCT entity_id, loaded_at FROM scenario_current
      WHERE entity_id IS NOT NULL AND coalesce(context, '') IN ('', '###')) s
LEFT JOIN entity_legacy e ON e.entity_id = s.entity_id AND e.loaded_at <= s.loaded_at
QUALIFY row_number() OVER (PARTITION BY s.entity_id, s.loaded_at ORDER BY e.loaded_at DESC, e.version_id DESC) = 1
