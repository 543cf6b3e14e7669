SELECT entity_id, approved_at, approval_id, previous_level, grade_level
FROM approval_history
WHERE grade_level >= previous_level + 2
