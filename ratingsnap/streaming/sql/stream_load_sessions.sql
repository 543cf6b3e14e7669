WITH marked AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY entity_id ORDER BY loaded_at) + INTERVAL 72 HOUR AS opens
    FROM statement_legacy
    WHERE entity_id IS NOT NULL AND loaded_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY entity_id ORDER BY loaded_at) AS burst FROM marked
)
SELECT entity_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS loads,
       max(fiscal_year) AS newest_year
FROM numbered
GROUP BY entity_id, burst
