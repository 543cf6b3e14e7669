WITH starts AS (
    SELECT entity_id, min_by(grade_level, approved_at) AS start_level, min(since) AS start_day
    FROM levels_in_force
    GROUP BY entity_id
), lives AS (
    SELECT s.start_level, min(e.since) IS NOT NULL AS fell,
           CAST(coalesce(min(e.since), (SELECT max(since) FROM levels_in_force)) - s.start_day AS INTEGER)
               AS duration_days
    FROM starts s
    LEFT JOIN levels_in_force e ON e.entity_id = s.entity_id AND e.grade_level > s.start_level
    GROUP BY s.entity_id, s.start_level, s.start_day
), falls AS (
    SELECT start_level, duration_days,
           (SELECT count(*) FROM lives o WHERE o.start_level = l.start_level AND o.duration_days >= l.duration_days)
               AS at_risk,
           count(*) AS downgrades
    FROM lives l
    WHERE fell
    GROUP BY start_level, duration_days
)
SELECT *, product(1 - downgrades / at_risk) OVER (PARTITION BY start_level ORDER BY duration_days) AS survival
FROM falls
