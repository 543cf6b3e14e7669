WITH texts AS (
    SELECT amount, rtrim(rtrim(CAST(amount AS VARCHAR), '0'), '.') AS source_text,
           CASE WHEN abs(amount) < 0.01 THEN '0.00' ELSE CAST(amount AS VARCHAR)[:-2] END AS exact_text
    FROM (SELECT sales AS amount FROM statement_current UNION SELECT assets FROM statement_current)
    WHERE amount IS NOT NULL
)
SELECT amount, source_text,
       CASE WHEN regexp_matches(source_text, '[^.]{3}$') THEN source_text[:-2]
            ELSE CAST(CAST(nullif(rtrim(source_text, '0'), '') AS DECIMAL(38, 2)) AS VARCHAR) END AS compat_text,
       exact_text, compat_text IS DISTINCT FROM exact_text AS differs
FROM texts
