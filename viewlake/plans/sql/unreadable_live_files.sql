-- uses: live_files, entries
SELECT
    table_ref, file_path,
    CASE
        WHEN version_id IS NULL THEN 'missing'
        WHEN entry_kind = 'delete_marker' THEN 'deleted'
        WHEN tier = 'GLACIER' THEN 'archived'
        WHEN e.size_bytes IS DISTINCT FROM f.size_bytes THEN 'size_mismatch'
    END AS problem,
    partition_day, record_count
FROM live_files f
LEFT JOIN entries e ON object_path = file_path AND object_state = 'current'
WHERE problem IS NOT NULL
