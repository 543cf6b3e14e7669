SELECT entity_id, context, approved_at, next_review_at, model_id, approval_status, is_deleted, is_latest_approved,
       is_primary, count(*) FILTER (WHERE generation = 'legacy') AS legacy_rows,
       count(*) FILTER (WHERE generation = 'current') AS current_rows
FROM conform_scenarios
WHERE approved_at <= {{cutover}}
GROUP BY ALL
HAVING legacy_rows <> current_rows
