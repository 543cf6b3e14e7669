WITH any_model AS (SELECT * FROM {{chosen_scenarios | model_test=true}})
SELECT r.*,
       CASE r.kind WHEN 'placeholder' THEN strftime(r.approved_at, '%Y-%m-%d %H:%M:%S.%f')
                   ELSE CAST(r.approved_at AS VARCHAR) END AS approveddate
FROM rating_snapshot r
SEMI JOIN any_model s ON s.entity_id = r.entity_id AND s.model_id = 'FA_FIN'
UNION ALL
SELECT s.entity_id, NULL, 'other_model', i.cdi, i.afm, s.grade, s.approved_at, CAST(s.next_review_at AS DATE),
       s.model_id, NULL, NULL, NULL, strftime(s.approved_at, '%d-%m-%Y')
FROM any_model s
JOIN {{entity_identity | model_test=true}} i ON i.entity_id = s.entity_id
WHERE s.model_id IS DISTINCT FROM 'FA_FIN'
