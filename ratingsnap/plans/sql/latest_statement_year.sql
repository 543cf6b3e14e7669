SELECT s.entity_id, coalesce(r.statement_id, 0) AS statement_id, h.fiscal_year
FROM latest_scenario s
LEFT JOIN ranked_statements r ON r.entity_id = s.entity_id AND r.statement_rank = 1
LEFT JOIN statement_legacy h ON h.financial_id = r.financial_id AND h.statement_id = r.statement_id
QUALIFY row_number() OVER (
    PARTITION BY s.entity_id ORDER BY h.loaded_at DESC, h.version_id DESC, h.fiscal_year DESC) = 1
