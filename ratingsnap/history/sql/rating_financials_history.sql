WITH approvals AS (
    SELECT *, CASE WHEN approved_at <= {{cutover}} THEN 'legacy' ELSE 'current' END AS generation FROM approval_history
), best AS (
    SELECT a.entity_id, a.approved_at, c.statement_rank, v.statement_key, v.fiscal_year, v.sales, v.assets
    FROM approvals a
    JOIN context_candidates c ON c.context = a.context
    JOIN conform_statements v ON v.generation = a.generation AND v.entity_id = a.entity_id
        AND v.financial_id = c.financial_id AND v.statement_id = c.statement_id AND v.loaded_at <= a.loaded_at
    QUALIFY row_number() OVER (
        PARTITION BY a.entity_id, a.approved_at
        ORDER BY c.statement_rank, v.loaded_at DESC, v.version_id DESC, v.statement_key DESC, v.fiscal_year DESC,
                 v.sales DESC, v.assets DESC) = 1
)
SELECT entity_id, approved_at, grade_level, generation, statement_rank, statement_key, fiscal_year, sales, assets
FROM approvals
LEFT JOIN best USING (entity_id, approved_at)
