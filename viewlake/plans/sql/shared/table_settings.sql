-- Each table's maximum snapshot age and target file size.
SELECT
    table_ref, current_snapshot_id,
    if(regexp_full_match(age, '[0-9]{1,15}'), try_cast(age AS BIGINT), 432000000) AS max_age_ms,
    if(regexp_full_match(size, '[0-9]{1,15}') AND try_cast(size AS BIGINT) > 0,
        try_cast(size AS BIGINT), 134217728) AS target_bytes
FROM (
    SELECT
        *,
        [p.prop_value FOR p IN table_properties
            IF p.prop_key = 'history.expire.max-snapshot-age-ms'][1] AS age,
        [p.prop_value FOR p IN table_properties
            IF p.prop_key = 'write.target-file-size-bytes'][1] AS size
    FROM catalog_tables
)
