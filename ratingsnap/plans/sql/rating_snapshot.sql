SELECT s.entity_id, f.statement_key, 'with_financials' AS kind, f.cdi, f.afm, s.grade, s.approved_at, f.review_date,
       'FA_FIN' AS model_id, f.fiscal_year, f.sales, f.assets
FROM latest_scenario s
JOIN first_available_statement f ON f.entity_id = s.entity_id
UNION ALL
SELECT s.entity_id, NULL, 'placeholder', i.cdi, i.afm, s.grade, s.approved_at, CAST(s.next_review_at AS DATE),
       'FA_FIN', NULL, NULL, NULL
FROM latest_scenario s
JOIN entity_identity i ON i.entity_id = s.entity_id
SEMI JOIN ranked_statements r ON r.entity_id = s.entity_id
ANTI JOIN first_available_statement f ON f.entity_id = s.entity_id
