-- Each entity's latest scenario, with all its columns and its grade.
SELECT s.*, g.grade_label, coalesce(g.grade, '') AS grade
FROM counting_scenarios s
LEFT JOIN entity_rating r ON r.approval_id = s.approval_id
LEFT JOIN reported_grades g ON g.grade_key = r.grade_key
WHERE s.entity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.entity_id
    ORDER BY s.approved_at DESC, s.approval_id DESC, g.grade_label DESC, s.loaded_at DESC, s.context DESC,
             s.next_review_at DESC, s.model_id DESC) = 1
