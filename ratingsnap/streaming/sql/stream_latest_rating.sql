SELECT entity_id, approval_id, approved_at, next_review_at, grade_label, grade
FROM {{latest_scenario | report_date=DATE 'infinity'}}
