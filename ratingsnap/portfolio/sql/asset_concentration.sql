SELECT entity_id, row_number() OVER by_size AS size_rank, assets,
       CAST(sum(assets) OVER by_size AS DECIMAL(31, 3)) AS cumulative_assets,
       CAST(sum(assets) OVER by_size AS DOUBLE) / CAST(sum(assets) OVER () AS DOUBLE) AS cumulative_share
FROM reported_entities
WHERE assets > 0
WINDOW by_size AS (ORDER BY assets DESC, entity_id)
