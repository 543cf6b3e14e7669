-- Every distinct context with each statement that it lists and the version that it names.
WITH pieces AS (
    SELECT context, financial_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(string_split(context, '#')[-1], ';') AS parts FROM decoded_contexts)
), entries AS (
    SELECT context, financial_id,
           TRY_CAST(regexp_extract(piece, '^ *([+-]?[0-9]+) *:', 1) AS INTEGER) AS id,
           TRY_CAST(regexp_extract(piece, '^[^:]*: *([+-]?[0-9]+) *$', 1) AS INTEGER) AS version
    FROM pieces
    WHERE contains(piece, ':')
    QUALIFY place <= max(place) FILTER (WHERE NOT starts_with(piece, ':')) OVER (PARTITION BY context)
)
SELECT context, financial_id, CAST(id AS BIGINT) AS statement_id, max(version) AS pinned_version
FROM entries
WHERE context NOT IN (SELECT context FROM entries WHERE id IS NULL)
GROUP BY ALL
