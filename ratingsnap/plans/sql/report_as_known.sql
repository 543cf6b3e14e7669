WITH scenario_current AS (
    SELECT s.* REPLACE (IF(o.entity_id IS NULL, s.is_latest_approved, 'true') AS is_latest_approved)
    FROM main.scenario_current s
    LEFT JOIN outdated_approvals o ON o.entity_id = s.entity_id AND o.approved_at = s.approved_at
    WHERE (s.loaded_at >= {{run_day}}) IS NOT TRUE
), scenario_legacy AS (
    SELECT s.* REPLACE (IF(o.entity_id IS NULL, s.is_latest_approved, true) AS is_latest_approved)
    FROM main.scenario_legacy s
    LEFT JOIN outdated_approvals o ON o.entity_id = s.entity_id AND o.approved_at = s.approved_at
    WHERE (s.loaded_at >= {{run_day}}) IS NOT TRUE
),
entity_current AS (FROM main.entity_current WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
entity_legacy AS (FROM main.entity_legacy WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
statement_current AS (FROM main.statement_current WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
statement_legacy AS (FROM main.statement_legacy WHERE (loaded_at >= {{run_day}}) IS NOT TRUE)
SELECT * FROM {{rating_snapshot}}
