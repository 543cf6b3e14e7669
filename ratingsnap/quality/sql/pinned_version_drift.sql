SELECT f.entity_id, f.statement_key, f.statement_id, f.version_id AS reported_version, l.pinned_version,
       CASE WHEN f.version_id IS NULL OR l.pinned_version IS NULL THEN 'unknown'
            WHEN f.version_id > l.pinned_version THEN 'newer'
            WHEN f.version_id < l.pinned_version THEN 'older'
            ELSE 'same' END AS drift
FROM first_available_statement f
JOIN latest_scenario s ON s.entity_id = f.entity_id
JOIN context_lists l ON l.context = s.context AND l.statement_id = f.statement_id
