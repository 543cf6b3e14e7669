WITH versioned AS (
    SELECT s.entity_id, coalesce(d.entity_version, a.entity_version) AS entity_version
    FROM latest_scenario s
    JOIN decoded_contexts d ON d.context IS NOT DISTINCT FROM s.context
    LEFT JOIN entity_version_asof a ON a.entity_id = s.entity_id AND a.loaded_at IS NOT DISTINCT FROM s.loaded_at
)
SELECT v.entity_id, v.entity_version, e.cdi, e.afm
FROM versioned v
JOIN entity_legacy e ON e.entity_id = v.entity_id AND e.version_id = v.entity_version
QUALIFY row_number() OVER (PARTITION BY v.entity_id ORDER BY e.cdi DESC, e.afm DESC) = 1
