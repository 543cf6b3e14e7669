WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY approved_at)
              - row_number() OVER (PARTITION BY entity_id, grade_level ORDER BY approved_at) AS run
    FROM approval_history
    WHERE grade_level IS NOT NULL
), spells AS (
    SELECT entity_id, grade_level, min(approved_at) AS valid_from, count(*) AS approvals
    FROM runs
    GROUP BY entity_id, grade_level, run
)
SELECT entity_id, valid_from, lead(valid_from) OVER in_time AS valid_to, grade_level, approvals,
       CASE WHEN grade_level > lag(grade_level) OVER in_time THEN 'downgrade'
            WHEN grade_level < lag(grade_level) OVER in_time THEN 'upgrade'
            ELSE 'first' END AS entered_by
FROM spells
WINDOW in_time AS (PARTITION BY entity_id ORDER BY valid_from)
