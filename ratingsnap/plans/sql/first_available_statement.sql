SELECT *
FROM (SELECT 'legacy' AS generation, * FROM legacy_financials_asof
      UNION ALL
      SELECT 'current', * FROM current_financials_asof)
QUALIFY statement_rank = min(statement_rank) OVER (PARTITION BY entity_id)
