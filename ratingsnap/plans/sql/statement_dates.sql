SELECT financial_id, statement_id, max(statement_date_key) AS statement_date_key,
       count(DISTINCT statement_date_key) AS distinct_dates
FROM statement_legacy
WHERE financial_id IS NOT NULL AND statement_id IS NOT NULL
GROUP BY financial_id, statement_id
