WITH present AS (
    SELECT * FROM conform_statements
    QUALIFY row_number() OVER (
        PARTITION BY generation, statement_key
        ORDER BY loaded_at DESC, version_id DESC, fiscal_year DESC, sales DESC, assets DESC, entity_id DESC) = 1
), unseen AS (
    SELECT p.* FROM present p
    JOIN latest_scenario s ON s.entity_id = p.entity_id AND s.generation = p.generation AND p.loaded_at > s.loaded_at
)
SELECT * FROM (
    SELECT f.entity_id, f.statement_key, f.generation, f.fiscal_year,
           u.statement_key IS NOT NULL
               AND (u.sales IS DISTINCT FROM f.sales OR u.assets IS DISTINCT FROM f.assets) AS restated,
           CAST(CASE WHEN restated THEN u.sales - f.sales END AS DECIMAL(22, 3)) AS sales_change,
           CAST(CASE WHEN restated THEN u.assets - f.assets END AS DECIMAL(22, 3)) AS assets_change,
           (SELECT max(n.fiscal_year) FROM unseen n
            WHERE n.entity_id = f.entity_id AND n.fiscal_year > f.fiscal_year) AS newer_year
    FROM first_available_statement f
    LEFT JOIN unseen u ON u.entity_id = f.entity_id AND u.statement_key = f.statement_key)
WHERE restated OR newer_year IS NOT NULL
