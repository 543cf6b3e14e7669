SELECT * EXCLUDE (line_no, entity_id, statement_key, sales, assets) FROM rendered_report
