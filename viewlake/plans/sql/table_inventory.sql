SELECT table_ref, table_namespace, len(schema_fields)::INT AS column_count, commits.*, sizes.*
FROM catalog_tables t,
    LATERAL (
        SELECT count(*) AS snapshot_count, max(committed_at) AT TIME ZONE 'UTC' AS last_commit_at
        FROM table_snapshots s
        WHERE s.table_ref = t.table_ref
    ) commits,
    LATERAL (
        SELECT
            count(*) AS data_files,
            coalesce(sum(record_count), 0)::BIGINT AS record_count,
            coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
        FROM snapshot_files
        WHERE snapshot_id = t.current_snapshot_id
    ) sizes
