SELECT CAST(0 AS BIGINT) AS line_no,
       'cdi;afm;grade;approveddate;nextreviewdate;ratingmodelname;fiscalyear;salesrevenues;totalassets;entityid' AS line
UNION ALL
SELECT line_no, array_to_string([
    CASE WHEN regexp_matches(field, '[;"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
    FOR field IN [cdi, afm, grade, approveddate, nextreviewdate, ratingmodelname, fiscalyear, salesrevenues,
                  totalassets, entityid]], ';')
FROM rendered_report
