SELECT s.approval_id, s.entity_id, s.context, s.approved_at, s.loaded_at, concat_ws(',',
    CASE WHEN s.approval_id IS NULL THEN 'no_approval_id' END,
    CASE WHEN s.entity_id IS NULL THEN 'no_entity' END,
    CASE WHEN s.approved_at IS NULL THEN 'no_approval_time' END,
    CASE WHEN s.loaded_at IS NULL THEN 'no_load_time' END,
    CASE WHEN s.next_review_at IS NULL THEN 'no_review_date' END,
    CASE WHEN s.is_deleted IS NULL OR s.is_latest_approved IS NULL OR s.is_primary IS NULL THEN 'bad_flag' END,
    CASE WHEN s.loaded_at < s.approved_at THEN 'loaded_early' END,
    CASE WHEN s.model_id = 'FA_FIN' AND (
        d.entity_version IS NULL OR d.financial_id = 0 OR d.entity_version = 0
        OR s.context NOT IN (SELECT context FROM context_lists)) THEN 'bad_context' END) AS faults
FROM typed_scenarios s
JOIN decoded_contexts d ON d.context IS NOT DISTINCT FROM s.context
WHERE s.approval_status = '2' AND faults <> ''
