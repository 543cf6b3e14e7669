WITH ages AS (
    SELECT DISTINCT f.entity_id, f.generation, f.statement_rank,
           CASE WHEN r.statement_date_key BETWEEN 10000000 AND 99999999 THEN CAST(s.approved_at AS DATE)
                - CAST(try_strptime(CAST(r.statement_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS age
    FROM first_available_statement f
    JOIN latest_scenario s ON s.entity_id = f.entity_id
    JOIN ranked_statements r ON r.entity_id = f.entity_id AND r.statement_id = f.statement_id
)
SELECT generation, statement_rank, count(*) AS entities, count(*) - count(age) AS undated,
       count(*) FILTER (WHERE age > 548) AS over_18_months,
       CAST(list(age ORDER BY age)[(count(age) + 1) // 2] AS INTEGER) AS median_age_days
FROM ages
GROUP BY generation, statement_rank
