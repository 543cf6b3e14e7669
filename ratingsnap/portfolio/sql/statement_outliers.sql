WITH centred AS (
    SELECT *, ln(turnover) - median(ln(turnover)) OVER (PARTITION BY fiscal_year) AS deviation
    FROM annual_financials
    WHERE sales > 0 AND assets > 0
)
SELECT entity_id, fiscal_year, sales, assets,
       0.6745 * deviation / nullif(median(abs(deviation)) OVER (PARTITION BY fiscal_year), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
