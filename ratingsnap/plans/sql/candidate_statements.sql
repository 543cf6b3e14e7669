SELECT h.*
FROM statement_legacy h
SEMI JOIN context_statement_bridge b ON b.financial_id = h.financial_id AND b.statement_id = h.statement_id
