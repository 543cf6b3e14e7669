SELECT s.entity_id, s.approval_id, s.model_id,
       CASE WHEN s.entity_id NOT IN (SELECT entity_id FROM {{entity_identity | model_test=true}}) THEN 'no_identity'
            WHEN s.model_id IS DISTINCT FROM 'FA_FIN' THEN 'other_model'
            WHEN s.entity_id NOT IN (SELECT entity_id FROM ranked_statements) THEN 'no_candidates'
            WHEN s.entity_id NOT IN (SELECT entity_id FROM first_available_statement) THEN 'placeholder'
            ELSE 'with_financials' END AS outcome,
       (SELECT count(*) FROM rating_snapshot_all_models r WHERE r.entity_id = s.entity_id) AS report_rows
FROM {{chosen_scenarios | model_test=true}} s
