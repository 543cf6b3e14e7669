WITH RECURSIVE walks(entity_id, origin_id, hops, cluster_size) AS (
    SELECT c.entity_id, c.entity_id, 0, c.cluster_size
    FROM identity_clusters c
    JOIN levels_in_force r ON r.entity_id = c.entity_id AND r.ended = DATE 'infinity' AND r.grade_level >= 9
    UNION
    SELECT l.linked_id, w.origin_id, w.hops + 1, w.cluster_size
    FROM walks w
    JOIN entity_links l ON l.entity_id = w.entity_id
    WHERE w.hops + 1 < w.cluster_size
)
SELECT entity_id, hops, origin_id AS nearest_entity_id
FROM walks
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY hops, origin_id) = 1
