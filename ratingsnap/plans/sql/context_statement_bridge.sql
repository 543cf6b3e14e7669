SELECT DISTINCT s.approval_id, s.entity_id, s.loaded_at, l.financial_id, l.statement_id
FROM scenario_current s
JOIN context_lists l ON l.context = s.context
