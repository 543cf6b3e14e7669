-- The years that the sales model learns from (positive sales) or fills in (null sales).
SELECT entity_id, fiscal_year, assets, prior_sales, sales
FROM annual_financials
WHERE assets > 0 AND prior_sales > 0 AND (sales > 0 OR sales IS NULL)
