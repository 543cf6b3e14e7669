SELECT m.month_end, r.grade_level, count(*) AS entities, count(*) FILTER (WHERE m.month_end - r.since > 365) AS stale,
       count(*) / sum(count(*)) OVER (PARTITION BY m.month_end) AS share
FROM (SELECT last_day(day) AS month_end
      FROM generate_series(DATE '2017-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) months(day)) m
JOIN levels_in_force r ON r.since <= m.month_end AND m.month_end < r.ended
GROUP BY m.month_end, r.grade_level
