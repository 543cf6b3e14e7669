-- For each latest rating, the entity's own rows of its listed statements in the rating's generation.
SELECT s.entity_id, l.statement_id, v.statement_key, v.loaded_at,
       coalesce(v.loaded_at <= s.loaded_at, false) AS in_time, v.has_amounts, v.fiscal_year, v.sales, v.assets
FROM latest_scenario s
JOIN context_lists l ON l.context = s.context
JOIN (SELECT 'legacy' AS generation, h.*, a.sales, a.assets, a.statement_key IS NOT NULL AS has_amounts
      FROM statement_legacy h
      LEFT JOIN statement_amount_legacy a ON a.statement_key = h.statement_key AND a.version_id = h.version_id
      UNION ALL
      SELECT 'current', *, true FROM typed_statements) v
  ON v.generation = s.generation AND v.entity_id = s.entity_id AND v.financial_id = l.financial_id
 AND v.statement_id = l.statement_id
