SELECT 'legacy' AS generation, * FROM legacy_versions
UNION
SELECT 'current', * FROM typed_statements
