SELECT grade, CAST(row_number() OVER (PARTITION BY grade ORDER BY assets DESC, entity_id) AS INTEGER) AS size_rank,
       entity_id, cdi, fiscal_year, assets
FROM reported_entities
WHERE assets IS NOT NULL
QUALIFY size_rank <= 20
