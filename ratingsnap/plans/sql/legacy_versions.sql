-- Every legacy header with every amount row of its key and version.
SELECT h.*, a.sales, a.assets
FROM statement_legacy h
JOIN statement_amount_legacy a ON a.statement_key = h.statement_key AND a.version_id = h.version_id
