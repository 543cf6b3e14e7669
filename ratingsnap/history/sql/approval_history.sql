WITH chosen AS (
    SELECT s.*, g.grade_label, TRY_CAST(regexp_extract(g.grade_label, '^[0-9]+') AS INTEGER) AS number,
           CASE WHEN number BETWEEN 1 AND 10 THEN number END AS grade_level
    FROM typed_scenarios s
    LEFT JOIN entity_rating r ON r.approval_id = s.approval_id
    LEFT JOIN rating_scale g ON g.grade_key = r.grade_key
    WHERE NOT s.is_deleted AND s.is_primary AND s.model_id = 'FA_FIN' AND s.approval_status = '2'
      AND s.entity_id IS NOT NULL AND s.approved_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.entity_id, s.approved_at
        ORDER BY s.approval_id DESC, g.grade_label DESC, s.loaded_at DESC, s.context DESC) = 1
)
SELECT entity_id, approved_at, CAST(row_number() OVER earlier AS INTEGER) AS approval_no, approval_id, context,
       loaded_at, grade_label, grade_level, lag(grade_level IGNORE NULLS) OVER earlier AS previous_level
FROM chosen
WINDOW earlier AS (PARTITION BY entity_id ORDER BY approved_at)
