WITH known AS (
    SELECT r.entity_id, r.statement_id
    FROM ranked_statements r
    JOIN latest_scenario s ON s.entity_id = r.entity_id
    JOIN statement_legacy h ON h.entity_id = r.entity_id AND h.financial_id = r.financial_id
                           AND h.statement_id = r.statement_id AND h.loaded_at <= s.loaded_at
    GROUP BY r.entity_id, r.statement_id
    QUALIFY row_number() OVER (
        PARTITION BY r.entity_id ORDER BY max(h.statement_date_key) DESC NULLS FIRST, r.statement_id DESC) = 1
)
SELECT r.entity_id, r.statement_id AS ranked_statement_id, k.statement_id AS known_statement_id
FROM ranked_statements r
LEFT JOIN known k ON k.entity_id = r.entity_id
WHERE r.statement_rank = 1 AND r.statement_id IS DISTINCT FROM k.statement_id
