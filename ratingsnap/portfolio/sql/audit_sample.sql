SELECT entity_id, grade, approval_id, count(*) OVER (PARTITION BY grade) AS grade_entities,
       row_number() OVER (
           PARTITION BY grade ORDER BY sha256(strftime({{report_date}}, '%Y%m%d:') || entity_id), entity_id) AS draw_no
FROM latest_scenario
QUALIFY draw_no <= ceil(grade_entities / 20)
