SELECT CASE grouping(grade, fiscal_year) WHEN 0 THEN 'grade_year' WHEN 1 THEN 'grade' WHEN 2 THEN 'year' ELSE 'all' END
           AS total_kind,
       grade, fiscal_year, count(*) AS entities, count(*) FILTER (WHERE kind = 'placeholder') AS placeholders,
       CAST(sum(sales) AS DECIMAL(31, 3)) AS sales, CAST(sum(assets) AS DECIMAL(31, 3)) AS assets
FROM reported_entities
GROUP BY CUBE (grade, fiscal_year)
HAVING count(*) > 0
