WITH loads AS (
    SELECT * FROM statement_current
    WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY statement_key, loaded_at ORDER BY version_id DESC, fiscal_year DESC, sales DESC, assets DESC) = 1
)
SELECT statement_key, loaded_at, lag(loaded_at) OVER in_time AS previous_loaded_at, version_id, sales, assets,
       sales - lag(sales) OVER in_time AS sales_change, assets - lag(assets) OVER in_time AS assets_change
FROM loads
WINDOW in_time AS (PARTITION BY statement_key ORDER BY loaded_at)
QUALIFY previous_loaded_at IS NOT NULL
    AND (sales IS DISTINCT FROM lag(sales) OVER in_time OR assets IS DISTINCT FROM lag(assets) OVER in_time)
