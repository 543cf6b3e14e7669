-- The figures by which each entity is put in a peer segment.
SELECT entity_id, fiscal_year, sales, assets
FROM annual_financials
WHERE sales > 0 AND assets > 0
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY entity_id)
