WITH ratings AS (
    SELECT DISTINCT s.*, i.entity_version,
           CASE r.kind WHEN 'placeholder' THEN 'legacy' ELSE s.generation END AS supplier
    FROM latest_scenario s
    JOIN rating_snapshot r ON r.entity_id = s.entity_id
    JOIN entity_identity i ON i.entity_id = s.entity_id
), available AS (
    SELECT * FROM filed_statements JOIN ranked_statements USING (entity_id, statement_id)
    WHERE in_time AND has_amounts
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY entity_id, statement_id, statement_key)
), reported AS (
    SELECT a.* FROM available a SEMI JOIN first_available_statement f USING (entity_id, statement_id)
)
SELECT r.entity_id, 'scenario' AS tie
FROM rival_scenarios r
SEMI JOIN ratings s ON s.entity_id = r.entity_id
LEFT JOIN (SELECT entity_id AS rival,
                  list((statement_key, kind, cdi, afm, grade, review_date, fiscal_year, sales, assets)
                       ORDER BY statement_key) AS lines
           FROM rival_reports GROUP BY entity_id) l ON l.rival = r.rival
GROUP BY r.entity_id HAVING count(DISTINCT [l.lines]) > 1
UNION
SELECT r.entity_id, 'scenario'
FROM rival_scenarios r
SEMI JOIN ratings s ON s.entity_id = r.entity_id
SEMI JOIN rival_reports l ON l.entity_id = r.rival AND l.kind = 'with_financials'
JOIN conform_scenarios c ON c.entity_id = r.entity_id AND c.approved_at = r.approved_at
                        AND c.generation = r.generation AND c.context = r.context
WHERE NOT c.is_deleted AND c.is_latest_approved AND c.is_primary AND c.approval_status = '2' AND c.model_id = 'FA_FIN'
GROUP BY r.entity_id, r.rival HAVING count(DISTINCT [CAST(c.next_review_at AS DATE)]) > 1
UNION
SELECT s.entity_id, 'grade'
FROM ratings s JOIN grade_lookup g USING (entity_id, approval_id)
WHERE g.grade <> s.grade
UNION
SELECT s.entity_id, 'identity'
FROM ratings s
JOIN (SELECT 'legacy' AS supplier, * FROM entity_legacy UNION ALL SELECT 'current', * FROM typed_entities) e
  ON e.supplier = s.supplier AND e.entity_id = s.entity_id AND e.version_id = s.entity_version
GROUP BY s.entity_id HAVING count(DISTINCT (e.cdi, e.afm)) > 1
UNION
SELECT r.entity_id, 'statement'
FROM reported r
JOIN available a ON a.entity_id = r.entity_id AND a.statement_id <> r.statement_id
                AND a.statement_date_key IS NOT DISTINCT FROM r.statement_date_key
UNION
SELECT entity_id, 'version'
FROM reported
GROUP BY entity_id, statement_key HAVING count(DISTINCT (fiscal_year, sales, assets)) > 1
