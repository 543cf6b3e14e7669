WITH frozen_scenarios AS (SELECT * FROM scenario_current SEMI JOIN latest_scenario USING (entity_id, approved_at)),
frozen_headers AS (SELECT * FROM statement_legacy SEMI JOIN ranked_statements USING (financial_id, statement_id)),
identified AS (SELECT entity_id AS id, entity_version FROM entity_identity),
read_ids AS (
    SELECT entity_id, TRY_CAST(entity_id AS BIGINT) AS id
    FROM (SELECT entity_id FROM entity_current UNION SELECT entity_id FROM statement_current)
    WHERE regexp_full_match(entity_id, ' *[+-]?[0-9]+ *')
)
SELECT table_name, key_text, count(*) AS row_count
FROM (
    SELECT 'scenario_current' AS table_name, approval_id::TEXT AS key_text FROM frozen_scenarios
    UNION ALL
    SELECT 'scenario_legacy', approval_id::TEXT
    FROM scenario_legacy SEMI JOIN latest_scenario USING (entity_id, approved_at)
    UNION ALL
    SELECT 'entity_rating', approval_id::TEXT FROM entity_rating SEMI JOIN frozen_scenarios USING (approval_id)
    UNION ALL
    SELECT 'rating_scale', grade_key FROM rating_scale
    UNION ALL
    SELECT 'entity_legacy', entity_id::TEXT
    FROM entity_legacy JOIN identified ON id = entity_id AND entity_version = version_id
    UNION ALL
    SELECT 'entity_current', entity_id
    FROM entity_current JOIN read_ids USING (entity_id) JOIN identified USING (id)
    WHERE entity_version = version_id
    UNION ALL
    SELECT 'statement_legacy', statement_key FROM frozen_headers
    UNION ALL
    SELECT 'statement_amount_legacy', statement_key
    FROM statement_amount_legacy SEMI JOIN frozen_headers USING (statement_key, version_id)
    UNION ALL
    SELECT 'statement_current', c.statement_key
    FROM statement_current c
    JOIN read_ids i USING (entity_id)
    JOIN ranked_statements r
      ON r.entity_id = i.id AND r.financial_id = c.financial_id AND r.statement_id = c.statement_id
    JOIN latest_scenario s ON s.entity_id = i.id AND c.loaded_at <= s.loaded_at)
GROUP BY ALL
