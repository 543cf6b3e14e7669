SELECT s.entity_id, s.generation, r.candidates,
       CASE WHEN s.generation = 'legacy' AND l.entity_id IS NULL THEN 'no_scenario_copy'
            WHEN s.generation = 'current' AND c.entity_id IS NULL THEN 'no_entity_copy'
            ELSE 'no_visible_statement' END AS reason
FROM latest_scenario s
JOIN (SELECT entity_id, count(*) AS candidates FROM ranked_statements GROUP BY entity_id) r ON r.entity_id = s.entity_id
SEMI JOIN entity_identity i ON i.entity_id = s.entity_id
ANTI JOIN first_available_statement f ON f.entity_id = s.entity_id
LEFT JOIN legacy_scenario_copies l ON l.entity_id = s.entity_id
LEFT JOIN current_entity_copies c ON c.entity_id = s.entity_id
