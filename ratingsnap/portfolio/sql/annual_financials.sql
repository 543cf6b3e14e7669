WITH years AS (
    SELECT entity_id, fiscal_year, statement_key, sales, assets
    FROM typed_statements
    WHERE entity_id IS NOT NULL AND fiscal_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, fiscal_year
        ORDER BY statement_date_key DESC, loaded_at DESC, version_id DESC, statement_key DESC, sales DESC, assets DESC
    ) = 1
)
SELECT y.*, p.sales AS prior_sales,
       CASE WHEN p.sales > 0 THEN CAST(y.sales - p.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) END AS sales_growth,
       CASE WHEN y.assets > 0 THEN CAST(y.sales AS DOUBLE) / CAST(y.assets AS DOUBLE) END AS turnover
FROM years y
LEFT JOIN years p ON p.entity_id = y.entity_id AND p.fiscal_year = CAST(y.fiscal_year AS BIGINT) - 1
