SELECT s.entity_id, c.financial_id, c.statement_id, c.statement_date_key, c.statement_rank
FROM latest_scenario s
JOIN context_candidates c ON c.context = s.context
