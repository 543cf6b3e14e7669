SELECT *
FROM (
    SELECT 'entity_rating' AS table_name, CAST(approval_id AS VARCHAR) AS key_text, count(*) AS row_count,
           count(DISTINCT t) AS variants
    FROM entity_rating t GROUP BY 2
    UNION ALL
    SELECT 'entity_legacy', entity_id || '/' || version_id, count(*), count(DISTINCT t)
    FROM entity_legacy t GROUP BY 2
    UNION ALL
    SELECT 'statement_legacy', statement_key || '/' || version_id, count(*), count(DISTINCT t)
    FROM statement_legacy t GROUP BY 2
    UNION ALL
    SELECT 'statement_amount_legacy', statement_key || '/' || version_id, count(*), count(DISTINCT t)
    FROM statement_amount_legacy t GROUP BY 2
    UNION ALL
    SELECT 'statement_current', statement_key || '/' || version_id, count(*), count(DISTINCT t)
    FROM statement_current t GROUP BY 2)
WHERE key_text IS NOT NULL AND variants > 1
