SELECT * FROM legacy_versions
