-- uses: entries
SELECT
    object_path,
    (SELECT min(table_ref) FROM catalog_tables
        WHERE table_location = split_part(object_path, '/data/', 1)) AS table_ref,
    size_bytes, modified_at
FROM entries
WHERE object_state = 'current' AND entry_kind = 'version' AND modified_at < TIMESTAMP '2024-01-29'
    AND contains(object_path, '/data/') AND object_path NOT IN (SELECT file_path FROM snapshot_files)
