WITH old_rows AS (SELECT * FROM {{rating_snapshot | report_date=DATE '2023-12-31'}}),
new_rows AS (SELECT * FROM rating_snapshot),
differing AS ((FROM old_rows EXCEPT FROM new_rows) UNION (FROM new_rows EXCEPT FROM old_rows))
SELECT entity_id,
       CASE WHEN o.grade IS NULL THEN 'added' WHEN n.grade IS NULL THEN 'removed'
            WHEN o.grade <> n.grade THEN 'regraded' ELSE 'refreshed' END AS change_kind,
       o.grade AS old_grade, n.grade AS new_grade,
       CAST(o.assets AS DECIMAL(31, 3)) AS old_assets, CAST(n.assets AS DECIMAL(31, 3)) AS new_assets
FROM (SELECT entity_id, grade, sum(assets) AS assets FROM old_rows GROUP BY ALL) o
FULL JOIN (SELECT entity_id, grade, sum(assets) AS assets FROM new_rows GROUP BY ALL) n USING (entity_id)
WHERE entity_id IN (SELECT entity_id FROM differing)
