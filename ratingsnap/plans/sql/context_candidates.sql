-- Every distinct context with the existing statements that it lists, in the order in which they are tried.
SELECT l.context, l.financial_id, l.statement_id, d.statement_date_key,
       CAST(row_number() OVER (
           PARTITION BY l.context ORDER BY d.statement_date_key DESC NULLS FIRST, l.statement_id DESC
       ) AS INTEGER) AS statement_rank
FROM context_lists l
JOIN statement_dates d ON d.financial_id = l.financial_id AND d.statement_id = l.statement_id
