-- The scenarios that count on the report date, with all their columns.
SELECT *, CASE WHEN approved_at <= {{cutover}} THEN 'legacy' ELSE 'current' END AS generation
FROM typed_scenarios
WHERE NOT is_deleted AND {{latest_test}} AND is_primary AND {{model_test}} AND approval_status = '2'
  AND CAST(approved_at AS DATE) <= {{report_date}}
