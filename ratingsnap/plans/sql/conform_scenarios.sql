SELECT 'current' AS generation, * FROM typed_scenarios
UNION ALL
SELECT 'legacy', * FROM scenario_legacy
