WITH declared (name, type) AS (
    VALUES ('event_type', 'string'), ('video_id', 'string'), ('user_id', 'string'),
        ('session_id', 'string'), ('bytes_read', 'long'), ('event_ts', 'timestamptz'),
        ('ingested_at', 'timestamptz')
), wanted (name, value) AS (
    VALUES ('write.format.default', 'parquet'), ('write.parquet.compression-codec', 'zstd'),
        ('write.target-file-size-bytes', '134217728'),
        ('history.expire.max-snapshot-age-ms', '432000000')
), fields AS (
    SELECT table_ref, f.field_name AS name, first(f ORDER BY place) AS f
    FROM (
        SELECT table_ref, unnest(schema_fields) AS f, generate_subscripts(schema_fields, 1) AS place
        FROM catalog_tables
    )
    WHERE f.field_name IS NOT NULL
    GROUP BY 1, 2
), findings AS (
    SELECT table_ref, 'missing' AS kind, name
    FROM (SELECT table_ref, name FROM catalog_tables, declared EXCEPT SELECT table_ref, name FROM fields)
    UNION ALL
    SELECT table_ref, 'mistyped', name
    FROM fields JOIN declared USING (name) WHERE f.field_type IS DISTINCT FROM type
    UNION ALL
    SELECT table_ref, 'extra', name FROM fields ANTI JOIN declared USING (name)
    UNION ALL
    SELECT table_ref, 'required', name FROM fields WHERE f.is_required
    UNION ALL
    SELECT table_ref, 'changed', name
    FROM catalog_tables, wanted
    WHERE [p.prop_value FOR p IN table_properties IF p.prop_key = name][1] IS DISTINCT FROM value
), listed AS (
    SELECT table_ref, map(list(kind), list(names)) AS names
    FROM (SELECT table_ref, kind, string_agg(name, ',' ORDER BY name) AS names FROM findings GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    table_ref,
    coalesce(names['missing'], '') AS missing_columns,
    coalesce(names['mistyped'], '') AS mistyped_columns,
    coalesce(names['extra'], '') AS extra_columns,
    coalesce(names['required'], '') AS required_columns,
    coalesce(names['changed'], '') AS changed_properties,
    coalesce(
        len(partition_fields) = 1 AND partition_fields[1].field_name = 'event_day'
        AND partition_fields[1].transform_name = 'day' AND partition_fields[1].source_id = f.field_id,
        false
    ) AS partitioning_matches,
    coalesce(names['missing'], names['mistyped'], names['required']) IS NULL AS accepts_appends
FROM catalog_tables
LEFT JOIN listed USING (table_ref)
LEFT JOIN (FROM fields WHERE name = 'event_ts') USING (table_ref)
