WITH RECURSIVE pooled AS (
    SELECT from_level, to_level, sum(entities) / sum(sum(entities)) OVER (PARTITION BY from_level) AS chance
    FROM rating_migration_matrix
    WHERE from_level < 10
    GROUP BY from_level, to_level
), one_year AS (
    SELECT from_level, to_level,
           CASE WHEN from_level IN (SELECT from_level FROM pooled) THEN coalesce(chance, 0)
                ELSE CAST(from_level = to_level AS DOUBLE) END AS probability
    FROM (SELECT CAST(cell // 10 + 1 AS INTEGER) AS from_level, CAST(cell % 10 + 1 AS INTEGER) AS to_level
          FROM range(100) cells(cell))
    LEFT JOIN pooled USING (from_level, to_level)
), horizons AS (
    SELECT 1 AS horizon_years, * FROM one_year
    UNION ALL
    SELECT h.horizon_years + 1, h.from_level, s.to_level, sum(h.probability * s.probability)
    FROM horizons h
    JOIN one_year s ON s.from_level = h.to_level
    WHERE h.horizon_years < 30
    GROUP BY ALL
)
SELECT * FROM horizons
