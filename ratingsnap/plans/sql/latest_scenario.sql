SELECT entity_id, approval_id, context, approved_at, loaded_at, next_review_at, generation, grade_label, grade
FROM chosen_scenarios
