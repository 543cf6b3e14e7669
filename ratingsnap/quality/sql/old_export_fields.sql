-- The lines with ten closed fields. These are taken off the front one at a time; "rest" is null after an unclosed one.
WITH RECURSIVE cut AS (
    SELECT line_id, line || ';' AS rest, []::TEXT[] AS f FROM old_export
    UNION ALL
    SELECT line_id, substr(rest, stop + 1 + quoted), list_append(f, substr(rest, 1 + quoted, stop - 1 - quoted))
    FROM (SELECT *, starts_with(rest, '"')::INT AS quoted,
                 IF(quoted = 1, nullif(strpos(rest[2:], '";'), 0) + 1, strpos(rest, ';')) AS stop
          FROM cut WHERE rest <> '')
)
SELECT line_id, f FROM cut WHERE rest = '' AND len(f) = 10
