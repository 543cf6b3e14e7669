WITH RECURSIVE reachable(entity_id, reached_id) AS (
    SELECT DISTINCT entity_id, entity_id FROM entity_legacy WHERE entity_id IS NOT NULL
    UNION
    SELECT r.entity_id, l.linked_id FROM reachable r JOIN entity_links l ON l.entity_id = r.reached_id
)
SELECT entity_id, min(reached_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY entity_id
