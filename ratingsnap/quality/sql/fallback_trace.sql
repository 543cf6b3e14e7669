SELECT s.entity_id, s.generation, l.statement_id, r.statement_rank, min(f.loaded_at) AS first_loaded_at,
       CASE WHEN r.statement_rank IS NULL THEN 'unknown_statement'
            WHEN count(f.entity_id) = 0 THEN 'not_filed'
            WHEN NOT bool_or(f.in_time) THEN 'not_loaded_in_time'
            WHEN NOT bool_or(f.in_time AND f.has_amounts) THEN 'no_amounts'
            WHEN c.statement_id IS NULL THEN 'rating_blocked'
            WHEN c.statement_id = l.statement_id THEN 'reported'
            ELSE 'outranked' END AS result
FROM latest_scenario s
JOIN context_lists l ON l.context = s.context
LEFT JOIN ranked_statements r ON r.entity_id = s.entity_id AND r.statement_id = l.statement_id
LEFT JOIN filed_statements f ON f.entity_id = s.entity_id AND f.statement_id = l.statement_id
LEFT JOIN first_available_statement c ON c.entity_id = s.entity_id
GROUP BY s.entity_id, s.generation, l.statement_id, r.statement_rank, c.statement_id
