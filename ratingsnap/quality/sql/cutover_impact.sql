WITH old_rows AS (SELECT * FROM rating_snapshot),
new_rows AS (SELECT * FROM {{rating_snapshot | cutover=TIMESTAMP '-infinity'}}),
differing AS ((FROM old_rows EXCEPT FROM new_rows) UNION (FROM new_rows EXCEPT FROM old_rows))
SELECT entity_id, o.kind AS old_kind, n.kind AS new_kind,
       CAST(o.sales AS DECIMAL(31, 3)) AS old_sales, CAST(n.sales AS DECIMAL(31, 3)) AS new_sales,
       CAST(o.assets AS DECIMAL(31, 3)) AS old_assets, CAST(n.assets AS DECIMAL(31, 3)) AS new_assets,
       entity_id IN (SELECT entity_id FROM differing) AS changed
FROM (SELECT entity_id, kind, sum(sales) AS sales, sum(assets) AS assets FROM old_rows GROUP BY ALL) o
JOIN (SELECT entity_id, kind, sum(sales) AS sales, sum(assets) AS assets FROM new_rows GROUP BY ALL) n USING (entity_id)
WHERE entity_id IN (SELECT entity_id FROM latest_scenario WHERE generation = 'legacy')
