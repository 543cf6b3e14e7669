SELECT approval_id, entity_id, context, approved_at, loaded_at, next_review_at, generation
FROM counting_scenarios
