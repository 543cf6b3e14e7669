WITH cells(table_name, column_name, value) AS (
    SELECT 'scenario_current', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM typed_scenarios)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'scenario_legacy', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM scenario_legacy)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'entity_rating', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM entity_rating)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rating_scale', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM rating_scale)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'entity_legacy', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM entity_legacy)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'entity_current', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM typed_entities)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'statement_legacy', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM statement_legacy)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'statement_amount_legacy', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM statement_amount_legacy)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'statement_current', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM typed_statements)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), texts(table_name, column_name, filled) AS (
    SELECT 'scenario_current', 'is_latest_approved', count(is_latest_approved) FROM scenario_current
    UNION ALL
    SELECT 'scenario_current', 'is_primary', count(is_primary) FROM scenario_current
    UNION ALL
    SELECT 'entity_current', 'entity_id', count(entity_id) FROM entity_current
    UNION ALL
    SELECT 'statement_current', 'entity_id', count(entity_id) FROM statement_current
)
SELECT table_name, column_name, count(c.column_name) AS row_count, row_count - count(c.value) AS null_count,
       count(DISTINCT c.value) AS distinct_count, coalesce(any_value(t.filled) - count(c.value), 0) AS unreadable_count
FROM information_schema.columns
LEFT JOIN cells c USING (table_name, column_name)
LEFT JOIN texts t USING (table_name, column_name)
WHERE table_name IN ('scenario_current', 'scenario_legacy', 'entity_rating', 'rating_scale', 'entity_legacy',
                     'entity_current', 'statement_legacy', 'statement_amount_legacy', 'statement_current')
GROUP BY table_name, column_name
