SELECT t.entity_id, CASE WHEN r.entity_id IS NULL THEN 'vanished' ELSE 'outdated' END AS gap,
       t.approved_at AS true_approved_at, t.grade AS true_grade,
       r.approved_at AS reported_approved_at, r.grade AS reported_grade
FROM {{latest_scenario | report_date=DATE '2022-12-31' | latest_test=true}} t
LEFT JOIN {{latest_scenario | report_date=DATE '2022-12-31'}} r ON r.entity_id = t.entity_id
WHERE r.entity_id IS NULL OR r.approved_at < t.approved_at
