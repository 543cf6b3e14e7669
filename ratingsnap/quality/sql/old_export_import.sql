WITH typed AS (
    SELECT line_id, nullif(f[1], '') AS cdi, nullif(f[2], '') AS afm, nullif(f[3], '') AS grade,
           IF(regexp_full_match(f[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
              AND f[4] NOT LIKE '0000%', TRY_CAST(f[4] AS TIMESTAMP), NULL) AS approved_at,
           IF(regexp_full_match(f[5], '\d\d-\d\d-\d{4}') AND f[5] NOT LIKE '%0000',
              try_strptime(f[5], '%d-%m-%Y')::DATE, NULL) AS review_date,
           nullif(f[6], '') AS model_id,
           IF(regexp_full_match(f[7], '-?\d+'), TRY_CAST(f[7] AS INTEGER), NULL) AS fiscal_year,
           IF(regexp_full_match(f[8], '-?\d+(\.\d{1,3})?'), TRY_CAST(f[8] AS DECIMAL(21, 3)), NULL) AS sales,
           IF(regexp_full_match(f[9], '-?\d+(\.\d{1,3})?'), TRY_CAST(f[9] AS DECIMAL(21, 3)), NULL) AS assets,
           IF(regexp_full_match(f[10], '-?\d+'), TRY_CAST(f[10] AS BIGINT), NULL) AS entity_id,
           len(list_filter(f, lambda field: field <> '')) AS filled
    FROM old_export_fields
), readable AS (
    SELECT * EXCLUDE (filled) FROM typed
    WHERE filled = list_count([cdi, afm, grade, approved_at::TEXT, review_date::TEXT, model_id, fiscal_year::TEXT,
                               sales::TEXT, assets::TEXT, entity_id::TEXT])
)
SELECT o.line_id, o.report_date, r.* EXCLUDE (line_id),
       CASE WHEN t.line_id IS NULL THEN 'bad_shape' WHEN r.line_id IS NULL THEN 'bad_value' END AS fault
FROM old_export o
LEFT JOIN typed t ON t.line_id = o.line_id
LEFT JOIN readable r ON r.line_id = o.line_id
WHERE o.line IS DISTINCT FROM
      'cdi;afm;grade;approveddate;nextreviewdate;ratingmodelname;fiscalyear;salesrevenues;totalassets;entityid'
