-- The latest ratings that the legacy generation also holds, with the review date found there.
SELECT s.entity_id, CAST(max(c.next_review_at) AS DATE) AS review_date
FROM latest_scenario s
JOIN scenario_legacy c ON c.entity_id = s.entity_id AND c.context = s.context AND c.approved_at = s.approved_at
WHERE NOT c.is_deleted AND c.is_latest_approved AND c.is_primary AND c.model_id = 'FA_FIN' AND c.approval_status = '2'
GROUP BY s.entity_id
