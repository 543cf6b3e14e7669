WITH newest AS (
    SELECT * FROM conform_statements
    QUALIFY row_number() OVER (
        PARTITION BY generation, statement_key
        ORDER BY loaded_at DESC, version_id DESC, fiscal_year DESC, sales DESC, assets DESC) = 1
)
SELECT statement_key,
       CASE WHEN c.generation IS NULL THEN 'only_legacy'
            WHEN l.generation IS NULL THEN 'only_current'
            WHEN (l.version_id, l.fiscal_year, l.sales, l.assets)
                 IS NOT DISTINCT FROM (c.version_id, c.fiscal_year, c.sales, c.assets) THEN 'equal'
            ELSE 'different' END AS status,
       l.version_id AS legacy_version, c.version_id AS current_version,
       c.sales - l.sales AS sales_gap, c.assets - l.assets AS assets_gap
FROM (SELECT * FROM newest WHERE generation = 'legacy') l
FULL JOIN (SELECT * FROM newest WHERE generation = 'current') c USING (statement_key)
