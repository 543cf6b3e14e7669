WITH chosen AS (
    SELECT generation, statement_key, version_id, entity_id, loaded_at, fiscal_year, sales, assets
    FROM conform_statements
    WHERE version_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY generation, statement_key, version_id
        ORDER BY loaded_at DESC, fiscal_year DESC, sales DESC, assets DESC, entity_id DESC) = 1
)
SELECT * EXCLUDE (generation),
       CASE WHEN generation = 'legacy' THEN 'legacy_only'
            WHEN count(*) OVER pair = 1 THEN 'inserted'
            WHEN count(DISTINCT (entity_id, loaded_at, fiscal_year, sales, assets)) OVER pair = 1 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM chosen
WINDOW pair AS (PARTITION BY statement_key, version_id)
QUALIFY generation = 'current' OR count(*) OVER pair = 1
