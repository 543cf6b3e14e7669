-- The current scenarios with their text flags read as booleans.
SELECT * REPLACE (
    CASE WHEN lower(trim(is_latest_approved, ' ')) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
         WHEN lower(trim(is_latest_approved, ' ')) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false
    END AS is_latest_approved,
    CASE WHEN lower(trim(is_primary, ' ')) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
         WHEN lower(trim(is_primary, ' ')) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false
    END AS is_primary)
FROM scenario_current
