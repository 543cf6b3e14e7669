WITH printed AS (
    SELECT runs.report_date, line_no, entity_id, statement_key,
           [cdi, afm, grade, approveddate, nextreviewdate, ratingmodelname, fiscalyear, salesrevenues, totalassets,
            entityid] AS f,
           [rtrim(rtrim(amount::TEXT, '0'), '.') FOR amount IN [sales, assets]] AS plain
    FROM (SELECT report_date, max(run_day) AS run_day FROM old_export GROUP BY report_date) runs,
    LATERAL {{rendered_report | report_date=runs.report_date | run_day=runs.run_day}} report
), new_lines AS (
    SELECT *, row_number() OVER (PARTITION BY report_date, f ORDER BY line_no) AS copy,
           array_to_string([IF(regexp_matches(x, '[;"\r\n]'), '"' || replace(x, '"', '""') || '"', x) FOR x IN f], ';')
               AS line,
           [IF(regexp_matches(x, '[^.]{3}$'), x[:-2], nullif(rtrim(x, '0'), '')::DECIMAL(38, 2)::TEXT) FOR x IN plain]
               AS by_old_rule
    FROM printed
), old_lines AS (
    SELECT i.report_date, line_id, entity_id, fault, line, f,
           row_number() OVER (PARTITION BY i.report_date, line ORDER BY line_id) AS copy
    FROM old_export_import i JOIN old_export USING (line_id) LEFT JOIN old_export_fields USING (line_id)
), old_left AS (
    SELECT *, coalesce(fault, IF(copy > 1, 'repeated', NULL)) AS alone,
           row_number() OVER (PARTITION BY report_date, entity_id, alone ORDER BY line_id) AS place
    FROM old_lines ANTI JOIN new_lines USING (report_date, line, copy)
), new_left AS (
    SELECT *, row_number() OVER (PARTITION BY report_date, entity_id ORDER BY line_no) AS place
    FROM new_lines ANTI JOIN old_lines USING (report_date, line, copy)
), compared AS (
    SELECT coalesce(o.report_date, n.report_date) AS report_date, line_id, alone,
           coalesce(o.entity_id, n.entity_id) AS entity_id, statement_key, o.line AS old_line, n.line AS new_line,
           [IF(o.f[i] = n.f[i], NULL, IF(i IN (8, 9) AND o.f[i] = by_old_rule[i - 7], 'amount_rule',
               ['identity', 'identity', 'rating', 'approval_time', 'review_date', 'rating', 'figures', 'figures',
                'figures', 'identity'][i])) FOR i IN range(1, 11)] AS found
    FROM old_left o
    FULL JOIN new_left n
      ON n.report_date = o.report_date AND n.entity_id = o.entity_id AND n.place = IF(alone IS NULL, o.place, NULL)
)
SELECT * EXCLUDE (alone, found),
       CASE WHEN new_line IS NULL THEN coalesce(alone, 'only_old')
            WHEN line_id IS NULL THEN 'only_new'
            ELSE coalesce(nullif(array_to_string(
                [x FOR x IN ['identity', 'rating', 'approval_time', 'review_date', 'figures', 'amount_rule']
                 IF list_contains(found, x)], ','), ''), 'quoting') END AS reasons
FROM compared
