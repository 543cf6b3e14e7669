WITH old_rows AS (SELECT * FROM {{report_of_earlier_loads | run_day=DATE '2024-04-01'}}),
new_rows AS (SELECT * FROM rating_snapshot),
differing AS ((FROM old_rows EXCEPT FROM new_rows) UNION (FROM new_rows EXCEPT FROM old_rows))
SELECT *, CASE WHEN entity_id NOT IN (SELECT entity_id FROM old_rows) THEN 'inserted'
               WHEN entity_id IN (SELECT entity_id FROM differing) THEN 'updated' ELSE 'kept' END AS merge_action
FROM new_rows
