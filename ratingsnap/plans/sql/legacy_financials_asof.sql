SELECT s.entity_id, r.statement_id, v.statement_key, r.statement_rank, v.version_id, i.cdi, i.afm, c.review_date,
       v.fiscal_year, v.sales, v.assets
FROM latest_scenario s
JOIN entity_identity i ON i.entity_id = s.entity_id
JOIN legacy_scenario_copies c ON c.entity_id = s.entity_id
JOIN ranked_statements r ON r.entity_id = s.entity_id
JOIN legacy_versions v ON v.entity_id = s.entity_id AND v.financial_id = r.financial_id
                      AND v.statement_id = r.statement_id AND v.loaded_at <= s.loaded_at
WHERE s.generation = 'legacy'
QUALIFY row_number() OVER (
    PARTITION BY s.entity_id, r.statement_id, v.statement_key
    ORDER BY v.loaded_at DESC, v.version_id DESC, v.fiscal_year DESC, v.sales DESC, v.assets DESC) = 1
