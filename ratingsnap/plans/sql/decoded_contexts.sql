-- Every distinct context with its financial set and pinned entity version.
SELECT context,
       CAST(coalesce(TRY_CAST(regexp_extract(context, '^ *([+-]?[0-9]+) *:', 1) AS INTEGER), 0) AS BIGINT)
           AS financial_id,
       CASE WHEN context NOT IN ('', '###') THEN coalesce(TRY_CAST(
           regexp_extract(regexp_replace(context, '^[^;]*;', ''), '^ *([+-]?[0-9]+) *#', 1) AS INTEGER), 0)
       END AS entity_version
FROM (SELECT DISTINCT context FROM scenario_current)
