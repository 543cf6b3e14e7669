WITH members AS (
    SELECT c.*, r.assets, TRY_CAST(regexp_extract(s.grade_label, '^[0-9]+') AS INTEGER) AS number,
           CASE WHEN number BETWEEN 1 AND 10 THEN number END AS grade_level
    FROM reported_entities r
    JOIN latest_scenario s ON s.entity_id = r.entity_id
    JOIN identity_clusters c ON c.entity_id = r.entity_id
)
SELECT cluster_id, cluster_size, count(*) AS reported_entities, CAST(sum(assets) AS DECIMAL(31, 3)) AS assets,
       min(grade_level) AS best_level, max(grade_level) AS worst_level
FROM members
GROUP BY cluster_id, cluster_size
HAVING count(*) > 1
