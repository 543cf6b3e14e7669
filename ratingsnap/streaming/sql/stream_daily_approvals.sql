SELECT CAST(approved_at AS DATE) AS approval_day, model_id, count(DISTINCT approval_id) AS approvals,
       count(DISTINCT approval_id) FILTER (WHERE loaded_at > approved_at + INTERVAL 168 HOUR) AS late_approvals
FROM scenario_current
WHERE approval_status = '2' AND NOT is_deleted AND approval_id IS NOT NULL AND approved_at IS NOT NULL
GROUP BY ALL
