WITH year_ends AS (
    SELECT r.entity_id, CAST(y.year AS INTEGER) AS year, r.grade_level
    FROM generate_series(2017, 2023) y(year)
    JOIN levels_in_force r ON r.since <= make_date(y.year, 12, 31) AND make_date(y.year, 12, 31) < r.ended
)
SELECT a.year AS from_year, a.grade_level AS from_level, b.grade_level AS to_level, count(*) AS entities,
       count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.grade_level) AS share
FROM year_ends a
JOIN year_ends b ON b.entity_id = a.entity_id AND b.year = a.year + 1
GROUP BY a.year, a.grade_level, b.grade_level
