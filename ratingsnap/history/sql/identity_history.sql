WITH loads AS (
    SELECT * FROM entity_legacy
    WHERE entity_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, loaded_at ORDER BY version_id DESC, cdi DESC, afm DESC) = 1
), openings AS (
    SELECT * FROM loads
    WINDOW in_time AS (PARTITION BY entity_id ORDER BY loaded_at)
    QUALIFY row_number() OVER in_time = 1
         OR cdi IS DISTINCT FROM lag(cdi) OVER in_time OR afm IS DISTINCT FROM lag(afm) OVER in_time
)
SELECT entity_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY entity_id ORDER BY loaded_at) AS valid_to,
       version_id, cdi, afm
FROM openings
