-- Every distinct eligible scenario of an entity's latest moment, numbered.
SELECT row_number() OVER (ORDER BY entity_id, approval_id, context, loaded_at, next_review_at) AS rival, *
FROM (SELECT DISTINCT e.* FROM eligible_scenarios e SEMI JOIN latest_scenario s USING (entity_id, approved_at))
