SELECT statement_key, version_id, loaded_at, fiscal_year, sales, assets
FROM statement_current
WHERE CAST(loaded_at AS DATE) <= {{report_date}}
QUALIFY row_number() OVER (
    PARTITION BY statement_key ORDER BY loaded_at DESC, version_id DESC, fiscal_year DESC, sales DESC, assets DESC) = 1
