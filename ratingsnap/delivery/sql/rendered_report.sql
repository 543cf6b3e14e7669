-- The report's ten text columns, with each row's place in the file, its keys and its uncut amounts.
SELECT row_number() OVER (ORDER BY kind DESC, entity_id, statement_key) AS line_no,
       coalesce(cdi, '') AS cdi, coalesce(afm, '') AS afm, grade,
       CASE kind WHEN 'placeholder' THEN strftime(approved_at, '%Y-%m-%d %H:%M:%S.%f')
                 ELSE CAST(approved_at AS VARCHAR) END AS approveddate,
       CASE WHEN review_date > {{run_day}} THEN strftime(review_date, '%d-%m-%Y') ELSE '' END AS nextreviewdate,
       model_id AS ratingmodelname, coalesce(CAST(fiscal_year AS VARCHAR), '') AS fiscalyear,
       CASE WHEN abs(sales) < 0.01 THEN '0.00' ELSE coalesce(CAST(sales AS VARCHAR)[:-2], '') END AS salesrevenues,
       CASE WHEN abs(assets) < 0.01 THEN '0.00' ELSE coalesce(CAST(assets AS VARCHAR)[:-2], '') END AS totalassets,
       CAST(entity_id AS VARCHAR) AS entityid, entity_id, statement_key, sales, assets
FROM rating_snapshot
