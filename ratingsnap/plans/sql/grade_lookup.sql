SELECT DISTINCT s.entity_id, s.approval_id, r.grade_key, g.grade_label, coalesce(g.grade, '') AS grade
FROM scenario_current s
LEFT JOIN entity_rating r ON r.approval_id = s.approval_id
LEFT JOIN reported_grades g ON g.grade_key = r.grade_key
