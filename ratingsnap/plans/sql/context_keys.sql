SELECT s.approval_id, s.entity_id, s.context, d.financial_id, d.entity_version
FROM scenario_current s
JOIN decoded_contexts d ON d.context IS NOT DISTINCT FROM s.context
