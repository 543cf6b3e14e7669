WITH reviews AS (
    SELECT entity_id, context, approved_at, CAST(max(next_review_at) AS DATE) AS review_date
    FROM counting_scenarios
    WHERE model_id = 'FA_FIN'
    GROUP BY ALL
)
SELECT s.entity_id, r.statement_id, v.statement_key, r.statement_rank, v.version_id, i.cdi, i.afm, c.review_date,
       v.fiscal_year, v.sales, v.assets
FROM latest_scenario s
JOIN current_entity_copies i ON i.entity_id = s.entity_id
JOIN reviews c ON c.entity_id = s.entity_id AND c.context = s.context AND c.approved_at = s.approved_at
JOIN ranked_statements r ON r.entity_id = s.entity_id
JOIN typed_statements v ON v.entity_id = s.entity_id AND v.financial_id = r.financial_id
                       AND v.statement_id = r.statement_id AND v.loaded_at <= s.loaded_at
WHERE s.generation = 'current'
QUALIFY row_number() OVER (
    PARTITION BY s.entity_id, r.statement_id, v.statement_key
    ORDER BY v.loaded_at DESC, v.version_id DESC, v.fiscal_year DESC, v.sales DESC, v.assets DESC) = 1
