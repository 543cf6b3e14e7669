WITH approvals AS (
    SELECT CAST(approved_at AS DATE) AS approval_day, CAST(min(loaded_at) AS DATE) AS load_day
    FROM scenario_current
    WHERE approval_status = '2' AND entity_id IS NOT NULL AND approved_at IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY entity_id, approved_at
), per_month AS (
    SELECT CAST(date_trunc('month', approval_day) AS DATE) AS approval_month, count(*) AS approvals,
           count(*) FILTER (WHERE load_day > last_day(approval_day)) AS after_month_end,
           list_sort(list(CAST(load_day - approval_day AS INTEGER))) AS lags
    FROM approvals
    GROUP BY 1
)
SELECT approval_month, approvals, after_month_end, lags[(approvals + 1) // 2] AS median_days,
       lags[(95 * approvals + 99) // 100] AS p95_days, lags[approvals] AS max_days
FROM per_month
