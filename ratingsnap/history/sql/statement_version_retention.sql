WITH periods AS (
    SELECT *, lead(loaded_at) OVER (
        PARTITION BY statement_key, entity_id, financial_id, statement_id ORDER BY loaded_at) AS superseded_at
    FROM (SELECT DISTINCT statement_key, entity_id, financial_id, statement_id, loaded_at FROM typed_statements)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT p.*, count(b.loaded_at) AS readers, readers > 0 OR p.superseded_at IS NULL AS retain
FROM periods p
LEFT JOIN context_statement_bridge b
    ON b.entity_id = p.entity_id AND b.financial_id = p.financial_id AND b.statement_id = p.statement_id
   AND b.loaded_at >= p.loaded_at AND b.loaded_at < coalesce(p.superseded_at, TIMESTAMP 'infinity')
GROUP BY p.statement_key, p.entity_id, p.financial_id, p.statement_id, p.loaded_at, p.superseded_at
