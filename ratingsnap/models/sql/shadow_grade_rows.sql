-- The approvals that the shadow grade model predicts, and which of them it must not learn from.
SELECT entity_id, approved_at, grade_level, year(approved_at) >= 2023 AS is_test
FROM rating_financials_history
WHERE grade_level IS NOT NULL AND sales > 0 AND assets > 0
