SELECT
    table_ref, table_location,
    coalesce(array_to_string([
        coalesce(f.field_name, '?') || ':' || coalesce(f.field_type, '?') || if(f.is_required, '!', '')
        FOR f IN schema_fields
    ], ','), '') AS schema_text,
    coalesce(array_to_string([
        coalesce(p.field_name, '?') || '=' || coalesce(p.transform_name, '?') || '('
        || coalesce([f.field_name FOR f IN schema_fields IF f.field_id = p.source_id][1], '?') || ')'
        FOR p IN partition_fields
    ], ','), '') AS partition_text,
    coalesce(array_to_string(list_sort([
        coalesce(p.prop_key, '?') || '=' || coalesce(p.prop_value, '?') FOR p IN table_properties
    ]), ','), '') AS properties_text,
    (SELECT count(*) FROM table_snapshots s WHERE s.table_ref = t.table_ref) AS snapshot_count
FROM catalog_tables t
