-- The report of a warehouse in which every rival is an entity, with a copy of all that its own entity has.
WITH owners AS (SELECT entity_id, rival FROM rival_scenarios),
scenario_current AS (
    SELECT rival AS entity_id, approval_id, context, approved_at, loaded_at, next_review_at, 'FA_FIN' AS model_id,
           '2' AS approval_status, false AS is_deleted, 't' AS is_latest_approved, 't' AS is_primary
    FROM rival_scenarios
),
scenario_legacy AS (SELECT t.* REPLACE (rival AS entity_id) FROM main.scenario_legacy t JOIN owners USING (entity_id)),
entity_legacy AS (SELECT t.* REPLACE (rival AS entity_id) FROM main.entity_legacy t JOIN owners USING (entity_id)),
statement_legacy AS (SELECT t.* REPLACE (rival AS entity_id) FROM main.statement_legacy t JOIN owners USING (entity_id)),
entity_current AS (SELECT t.* REPLACE (rival::TEXT AS entity_id) FROM typed_entities t JOIN owners USING (entity_id)),
statement_current AS (SELECT t.* REPLACE (rival::TEXT AS entity_id) FROM typed_statements t JOIN owners USING (entity_id))
SELECT * FROM {{rating_snapshot}}
