-- The report over the rows loaded before the run day, with their flags as they are stored.
WITH scenario_current AS (FROM main.scenario_current WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
scenario_legacy AS (FROM main.scenario_legacy WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
entity_current AS (FROM main.entity_current WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
entity_legacy AS (FROM main.entity_legacy WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
statement_current AS (FROM main.statement_current WHERE (loaded_at >= {{run_day}}) IS NOT TRUE),
statement_legacy AS (FROM main.statement_legacy WHERE (loaded_at >= {{run_day}}) IS NOT TRUE)
SELECT * FROM {{rating_snapshot}}
