WITH children(link, key_value, found) AS (
    SELECT 'scenario_rating', CAST(approval_id AS VARCHAR), approval_id IN (SELECT approval_id FROM entity_rating)
    FROM scenario_current
    UNION ALL
    SELECT 'rating_grade', grade_key, grade_key IN (SELECT grade_key FROM rating_scale)
    FROM entity_rating
    UNION ALL
    SELECT 'scenario_entity', CAST(entity_id AS VARCHAR), entity_id IN (SELECT entity_id FROM entity_legacy)
    FROM scenario_current
    UNION ALL
    SELECT 'statement_entity', CAST(entity_id AS VARCHAR), entity_id IN (SELECT entity_id FROM entity_legacy)
    FROM statement_legacy
    UNION ALL
    SELECT 'header_amount', statement_key || '/' || version_id,
           statement_key || '/' || version_id IN (
               SELECT statement_key || '/' || version_id FROM statement_amount_legacy)
    FROM statement_legacy
    UNION ALL
    SELECT 'amount_header', statement_key || '/' || version_id,
           statement_key || '/' || version_id IN (SELECT statement_key || '/' || version_id FROM statement_legacy)
    FROM statement_amount_legacy
)
SELECT l.link, count(c.link) AS child_rows, count(c.link) - count(key_value) AS null_key_rows,
       count(key_value) FILTER (WHERE found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key_value) FILTER (WHERE found IS NOT TRUE) AS orphan_keys
FROM (VALUES ('scenario_rating'), ('rating_grade'), ('scenario_entity'), ('statement_entity'), ('header_amount'),
             ('amount_header')) l(link)
LEFT JOIN children c ON c.link = l.link
GROUP BY l.link
