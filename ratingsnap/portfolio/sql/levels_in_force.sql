-- Every approval that has a level, with the day on which the next such approval took its place.
SELECT entity_id, approved_at, grade_level, CAST(approved_at AS DATE) AS since,
       lead(CAST(approved_at AS DATE), 1, DATE 'infinity') OVER (PARTITION BY entity_id ORDER BY approved_at) AS ended
FROM approval_history
WHERE grade_level IS NOT NULL
