-- The approvals that the downgrade risk model scores, with their cohorts and what really followed.
SELECT entity_id, approved_at,
       CASE WHEN approved_at < '2020-07-01' THEN 'train' WHEN year(approved_at) = 2022 THEN 'test' ELSE 'other' END
           AS cohort,
       EXISTS (SELECT 1 FROM approval_history b
               WHERE b.entity_id = a.entity_id AND b.approved_at > a.approved_at AND b.grade_level > a.grade_level
                 AND CAST(b.approved_at AS DATE) - CAST(a.approved_at AS DATE) <= 540) AS downgraded
FROM approval_history a
WHERE grade_level IS NOT NULL
